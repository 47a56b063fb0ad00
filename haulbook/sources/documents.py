"""Reader for invoice documents (.docx), which are zip archives with embedded receipt photos."""

import hashlib
import io
import zipfile
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from haulbook.schemas import INT, LONG, STRING, schema_of
from haulbook.sources.archives import decode_files

_MEDIA_FOLDER = "word/media/"
_READ_CHUNK_BYTES = 2**20


def decode_documents(uploads: DataFrame, with_content: bool = False) -> DataFrame:
    """Replace each upload's ``file_bytes`` with an ``images`` array and ``read_error``.

    Images are numbered from 1 in code point order of their names, so ``image10`` precedes ``image2``. They are hashed
    in the task that extracts them; their bytes (``image_bytes``) are returned only if ``with_content`` is set.
    """
    content_field = {"image_bytes": BinaryType()} if with_content else {}
    image_schema = schema_of(
        receipt_index=INT,
        member_name=STRING,
        size_bytes=LONG,
        image_sha256=STRING,
        **content_field,
    )
    return decode_files(
        uploads,
        lambda content: [_extract_images(content, with_content)],
        images=image_schema,
    )


def explode_images(documents: DataFrame) -> DataFrame:
    """Explode decoded documents into one row per image, keeping the other document columns."""
    return documents.select("*", F.inline("images")).drop("images", "read_error")


def _extract_images(content: bytes, with_content: bool) -> Iterator[tuple]:
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        members = [
            entry
            for entry in archive.infolist()
            if entry.filename.startswith(_MEDIA_FOLDER)
        ]
        members.sort(key=lambda entry: entry.filename)
        for receipt_index, member in enumerate(members, 1):
            digest, chunks = hashlib.sha256(), []
            with archive.open(member) as image_file:
                while chunk := image_file.read(_READ_CHUNK_BYTES):
                    digest.update(chunk)
                    if with_content:
                        chunks.append(chunk)
            metadata = (
                receipt_index,
                member.filename,
                member.file_size,
                digest.hexdigest(),
            )
            yield (*metadata, b"".join(chunks)) if with_content else metadata
