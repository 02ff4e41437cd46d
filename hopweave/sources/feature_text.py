"""Feature text format: one ``id;[v,v,...]`` line per node, using JSON number syntax."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopweave.functions.parsing import optimization_barrier, parse_id, parse_vector
from hopweave.functions.vectors import feature_validation_error
from hopweave.sources.checked import Checked
from hopweave.storage import Location

# Matches only the line structure. The JSON parser validates the numbers between the brackets.
LINE_STRUCTURE_PATTERN = r"\A[^;]*+;\s*+\[[^\]]*+\]\s*+\z"

# Captures the id before the semicolon, optionally in double quotes.
LINE_ID_PATTERN = r'\A\s*("?)([0-9]+)\1\s*;'


def parse_feature_lines(lines: DataFrame, width: int) -> Checked:
    """Parse lines into ``shard_id``, ``id`` and ``features``, requiring ``width`` finite values."""
    line = F.col("line")
    vector_json = F.substr(line, F.instr(line, ";") + 1)
    for non_json_whitespace in "\v\f":
        vector_json = F.replace(vector_json, F.lit(non_json_whitespace), F.lit(" "))
    parsed_df = lines.withColumn(
        "id", parse_id(F.regexp_extract(line, LINE_ID_PATTERN, 2))
    ).withColumn(
        "features",
        optimization_barrier(
            F.when(line.rlike(LINE_STRUCTURE_PATTERN), parse_vector(vector_json))
        ),
    )
    reason = (
        F.when(F.isnull("features"), "line_malformed")
        .when(F.isnull("id"), "id_invalid")
        .otherwise(feature_validation_error(F.col("features"), width))
    )
    return Checked.of(
        "feature_text", parsed_df, ["shard_id", "id", "features"], reason, line
    )


def write_feature_lines(features: DataFrame, location: Location) -> None:
    """Write ``id`` and ``features`` as text that round-trips exactly, overwriting earlier output."""
    lines = features.select(F.concat_ws(";", "id", F.to_json("features")))
    lines.write.mode("overwrite").text(location.path)
