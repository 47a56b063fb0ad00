"""Output contracts for the queries: the schemas and unique keys that downstream consumers rely on."""

from configparser import ConfigParser
from pathlib import Path


class OutputContracts:
    def __init__(self, path=Path(__file__).with_name("result_shapes.ini")):
        self._declared = ConfigParser()
        self._declared.read(path)

    def assert_columns(self, name, df):
        assert df.dtypes == [
            tuple(column.split())
            for column in self._declared[name]["columns"].split(",")
        ]

    def assert_key(self, name, rows):
        if key := self._declared[name].get("key"):
            assert len(
                {tuple(row[column] for column in key.split(", ")) for row in rows}
            ) == len(rows)
