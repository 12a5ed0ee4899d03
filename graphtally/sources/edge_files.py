"""Read and write edge lists as text files.

Directed files contain ``src dst weight`` lines. Undirected files contain blocks of a single-number timer header,
``src dst delay`` lines and a blank line. Each line is parsed independently, so large files can be split across tasks.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from graphtally.functions.nulls import all_not_null
from graphtally.functions.tokens import split_tokens, to_decimal, to_integer
from graphtally.runtime.folders import create_file, list_names

# A selection round exchanges three messages per channel, so its timer is three times the maximum delay.
TIMEOUT_DELAY_MULTIPLIER = 3


def parse_numbers(
    lines_df: DataFrame, attr_col: str, parse_attr: Callable[[Column], Column]
) -> DataFrame:
    """Add ``n_tokens`` to each line (``value``), and its first three tokens as ``src``, ``dst`` and ``attr_col``.

    Missing or unparseable tokens become null.
    """
    # The single-row generators block predicate pushdown, which would duplicate the parsing in downstream filters.
    tokenized_df = lines_df.select(
        "*", F.explode(F.array(split_tokens("value"))).alias("tokens")
    )
    parsed_fields = F.struct(
        F.size("tokens").alias("n_tokens"),
        to_integer(F.get("tokens", 0)).alias("src"),
        to_integer(F.get("tokens", 1)).alias("dst"),
        parse_attr(F.get("tokens", 2)).alias(attr_col),
    )
    return tokenized_df.select(*lines_df.columns, F.inline(F.array(parsed_fields)))


def _classify_lines(parsed_df: DataFrame, attr_col: str, problem: Column) -> DataFrame:
    """Keep the parsed fields of valid lines, and the raw text of lines that have a ``problem``."""
    is_valid = F.isnull("problem")
    return parsed_df.withColumn("problem", problem).select(
        *(
            F.when(is_valid, F.col(name)).alias(name)
            for name in ("src", "dst", attr_col)
        ),
        "problem",
        F.when(~is_valid, F.col("value")).alias("bad_line"),
    )


def parse_link_lines(lines_df: DataFrame) -> DataFrame:
    """Parse a batch or stream of text lines (``value``) into ``src, dst, weight, problem, bad_line``.

    Blank lines are dropped and tokens after the third are ignored. A malformed line keeps its raw text, with
    ``problem`` set to ``short``, ``bad_id`` or ``bad_weight``.
    """
    problem = F.expr("""CASE WHEN n_tokens < 3 THEN 'short'
                WHEN src IS NULL OR dst IS NULL THEN 'bad_id'
                WHEN weight IS NULL THEN 'bad_weight' END""")
    return _classify_lines(
        parse_numbers(lines_df, "weight", to_decimal).filter("n_tokens > 0"),
        "weight",
        problem,
    )


def parse_undirected_lines(lines_df: DataFrame) -> DataFrame:
    """Parse text lines (``value``) into ``src, dst, delay, problem, bad_line``.

    Blank lines and single-token headers are dropped wherever they appear. Any other line that is not exactly three
    integers keeps its raw text, with ``problem`` set to ``short``, ``long``, ``bad_id`` or ``bad_delay``.
    """
    problem = F.expr("""CASE WHEN n_tokens < 3 THEN 'short'
                WHEN n_tokens > 3 THEN 'long'
                WHEN src IS NULL OR dst IS NULL THEN 'bad_id'
                WHEN delay IS NULL THEN 'bad_delay' END""")
    return _classify_lines(
        parse_numbers(lines_df, "delay", to_integer).filter("n_tokens > 1"),
        "delay",
        problem,
    )


def read_edges(spark: SparkSession, path: str) -> DataFrame:
    """Read directed edge files; see ``parse_link_lines``."""
    return parse_link_lines(spark.read.text(path, recursiveFileLookup=True))


def read_undirected_edges(spark: SparkSession, path: str) -> DataFrame:
    """Read undirected edge files, one row per line as written; see ``parse_undirected_lines``."""
    return parse_undirected_lines(spark.read.text(path, recursiveFileLookup=True))


def read_lines_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the lines of text files that arrive in ``path`` or its subfolders."""
    reader = spark.readStream.option("recursiveFileLookup", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(path)


def sound_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the valid parsed lines as typed edges."""
    return parsed_df.filter("problem IS NULL").drop("problem", "bad_line")


def get_malformed_lines(parsed_df: DataFrame) -> DataFrame:
    """Return ``problem, bad_line`` for the lines that could not be parsed as edges."""
    return parsed_df.filter("problem IS NOT NULL").select("problem", "bad_line")


def get_invalid_link_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the link lines that are malformed or have a negative weight, flagged as ``negative_weight``."""
    problem = F.coalesce("problem", F.when(F.col("weight") < 0, "negative_weight"))
    return parsed_df.withColumn("problem", problem).filter("problem IS NOT NULL")


def write_edges(
    edges_df: DataFrame, path: str, value: str = "delay", header: bool = True
) -> None:
    """Write one ``src dst value`` line per edge to a new or empty folder, skipping edges with a null field.

    With ``header``, the files in name order form one undirected block: the timer (if there are edges), the edge
    lines and a blank line. The edge lines are written in parallel, followed by the one-line header and trailer files.
    """
    spark = edges_df.sparkSession
    if list_names(spark, path):
        raise FileExistsError(f"{path} is not empty")
    if header and dict(edges_df.dtypes)[value] not in (
        "tinyint",
        "smallint",
        "int",
        "bigint",
    ):
        raise TypeError(f"undirected edge files need whole numbers in {value!r}")
    observation = Observation()
    valid_df = edges_df.filter(all_not_null("src", "dst", value)).observe(
        observation, F.max(value).alias("largest")
    )
    valid_df.select(F.concat_ws(" ", "src", "dst", value)).write.mode("append").text(
        path
    )
    if header:
        max_value = observation.get["largest"]
        if max_value is not None:
            create_file(
                spark, f"{path}/header.txt", f"{TIMEOUT_DELAY_MULTIPLIER * max_value}\n"
            )
        create_file(spark, f"{path}/trailer.txt", "\n")
