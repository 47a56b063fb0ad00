from haulbook.llm.__main__ import main
from tests.support.plain_tables import table


def test_writes_output_table_named_after_query(spark, sample_dir, tmp_path):
    main(["document_licenses", sample_dir, str(tmp_path)])
    assert len(table(str(tmp_path), "document_licenses")) == len(
        table(sample_dir, "documents")
    )
