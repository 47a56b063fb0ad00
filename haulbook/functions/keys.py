"""Expressions for parsing the object keys of uploaded files and generating record ids."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from haulbook.domain import PLACEHOLDER_VEHICLE

_POSITION_BITS = 20
_EXTRACTED_RECORD_FLAG = 1 << 62


def decode_key(encoded_key: Column) -> Column:
    """URL-decode an object key from a notification. A ``%`` that does not start a valid escape is preserved."""
    return F.url_decode(F.regexp_replace(encoded_key, "%(?![0-9A-Fa-f]{2})", "%25"))


def vehicle_of(object_key: Column) -> Column:
    """Extract the vehicle id before the first underscore in the file name, falling back to the placeholder."""
    file_name = F.substring_index(object_key, "/", -1)
    return F.when(
        F.instr(file_name, "_") > 1, F.substring_index(file_name, "_", 1)
    ).otherwise(PLACEHOLDER_VEHICLE)


def replace_extension(object_key: Column, suffix: str) -> Column:
    """Replace everything from the key's last dot onward with ``suffix``, or append it if there is no dot."""
    return F.concat(F.regexp_replace(object_key, r"\.[^.]*+\z", ""), F.lit(suffix))


def record_id(upload_id: Column, position: Column) -> Column:
    """Generate a deterministic id for a record extracted from an upload.

    For upload ids below 2**42, record ids are unique and greater than all load numbers, since a sheet has at most
    2**20 rows. The upload id is rotated rather than shifted, so hash-based ids retain all their bits.
    """
    rotated = F.shiftleft(upload_id, _POSITION_BITS).bitwiseOR(
        F.shiftrightunsigned(upload_id, 64 - _POSITION_BITS)
    )
    return rotated.bitwiseXOR(position).bitwiseXOR(F.lit(_EXTRACTED_RECORD_FLAG))
