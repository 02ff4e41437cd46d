"""Column expressions that parse text into typed values, returning null for invalid input."""

from pyspark.sql import Column
from pyspark.sql import functions as F

STRICT_JSON = {"allowSingleQuotes": "false"}


def parse_id(text: Column) -> Column:
    """Parse a node id, which must consist of ASCII digits and fit in a bigint."""
    return F.when(text.rlike(r"\A[0-9]+\z"), text.try_cast("bigint"))


def parse_vector(text: Column) -> Column:
    """Parse a JSON array of numbers, rounding each to the nearest double."""
    return F.from_json(text, "array<double>", STRICT_JSON)


def parse_json_object(text: Column, data_type: str) -> Column:
    """Parse the text into ``content`` if it is exactly one complete JSON object.

    ``partial`` is true if a field was set to null because of a type mismatch. ``data_type`` must be
    a map of variants, or a struct with a variant field ``seal``.

    ``from_json`` alone may return partial results for truncated input, and it ignores trailing
    text. To detect both, the object is wrapped in an array whose second element must be a sentinel
    (``seal``). The sentinel holds the hash of the text, which the text itself cannot contain.
    """
    checksum = F.xxhash64(text).cast("string")
    envelope = F.concat(
        F.lit('{"pair":['), text, F.lit(',{"seal":"'), checksum, F.lit('"}]}')
    )
    options = STRICT_JSON | {"columnNameOfCorruptRecord": "misread"}
    parsed = F.from_json(envelope, f"pair array<{data_type}>, misread string", options)

    def extract_content(record: Column) -> Column:
        checksum_matches = (
            F.get(record["pair"], 1)["seal"].try_cast("string") == checksum
        )
        content = F.when(checksum_matches, F.get(record["pair"], 0))
        return F.struct(
            content.alias("content"), record["misread"].isNotNull().alias("partial")
        )

    return F.transform(F.array(parsed), extract_content)[0]


def strict_cast(variant: Column, data_type: str) -> Column:
    """Cast a variant only if its type matches. A plain cast would coerce 1.5, "1" and true to 1."""
    return F.when(
        F.schema_of_variant(variant) == data_type.upper(), variant.try_cast(data_type)
    )


def optimization_barrier(value: Column) -> Column:
    """Block predicate pushdown so that filters do not each re-evaluate an expensive expression."""
    return F.explode(F.array(value))
