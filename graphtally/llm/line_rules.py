"""Quality rules in built-in expressions: measures of a single text, and lines that a host repeats across documents."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphtally.llm.corpus import prepare_documents, materialize
from graphtally.runtime.skew import Grouping

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
WINDOW_WORDS = 8


@dataclass(frozen=True)
class QualityThresholds:
    """When a document fails on its own, when a line is boilerplate, and when a document is depleted."""

    min_words: int = 20
    max_repeat_percent: int = 30
    # A line is boilerplate if more documents of its host than both of these allow hold it.
    max_line_documents: int = 10
    max_line_share: float = 0.005
    # A document is depleted if its other lines hold less than this share of the characters in its lines.
    min_remaining_share: float = 0.3
    # However large the host, ``max_line_share`` never allows a line in more documents than this.
    line_share_ceiling: int = 100


def _with_repeated_word_count(rows: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``, the number of ``words`` inside windows that occur more than once.

    Sorting numbers is far cheaper than sorting strings. So each window first becomes one number, with a hash of half
    its words above its position, and only the windows whose hash recurs are spelled out and compared.

    An array that a lambda reads is named at least twice. That keeps the optimizer from inlining it there, where it
    would be rebuilt for every element.
    """
    every_other_word = ", ".join(
        f"words[at + {step}]" for step in range(0, WINDOW_WORDS, 2)
    )
    every_word = ", ".join(f"words[at + {step}]" for step in range(WINDOW_WORDS))
    steps = {
        "keys": f"""CASE WHEN size(words) > {WINDOW_WORDS} THEN sort_array(transform(
            sequence(0, size(words) - {WINDOW_WORDS}), at -> (bigint(hash({every_other_word})) << 32) | at)) END""",
        "suspects": f"""transform(
            filter(keys, (key, at) -> (key >> 32) IN (get(keys, at - 1) >> 32, get(keys, at + 1) >> 32)),
            key -> int(key & {2**31 - 1}))""",
        "sorted": f"""sort_array(
            transform(suspects, at -> named_struct('held', concat_ws(' ', {every_word}), 'at', at)))""",
        "starts": """sort_array(
            filter(sorted, (this, at) -> this.held IN (get(sorted, at - 1).held, get(sorted, at + 1).held)).at)""",
        "n_repeat_words": f"""coalesce(aggregate(
            transform(starts, (start, at) -> least({WINDOW_WORDS}, start - get(starts, at - 1))),
            0L, (total, added) -> total + added), 0L)""",
    }
    for name, sql in steps.items():
        rows = rows.withColumn(name, F.expr(sql))
    return rows


def _has_word(line: Column) -> Column:
    return line.rlike(WORD_PATTERN)


def _compute_text_metrics(texts: DataFrame) -> DataFrame:
    parts = {
        "words": F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0),
        "lines": F.filter(F.split("text", "\n"), _has_word),
    }
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.regexp_count("text", F.lit(SYMBOL_PATTERN)),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.col("n_repeat_words"),
    }
    measured = _with_repeated_word_count(texts.withColumns(parts))
    return measured.select(
        "doc_id",
        *(count.cast("long").alias(name) for name, count in counts.items()),
        "text",
    )


def normalise_line(line: Column) -> Column:
    """A line's letters in lower case, so that dates, counters, punctuation and spacing do not tell lines apart."""
    return F.lower(F.regexp_replace(line, r"\P{L}+", ""))


def _find_boilerplate_lines(texts: DataFrame, limits: QualityThresholds) -> DataFrame:
    """``doc_id, removed, remaining_share``: the numbers of each document's frequent lines, and what they leave."""
    hosted = texts.select("doc_id", F.xxhash64("source").alias("host"), "text")
    lines = materialize(
        hosted.select(
            "doc_id",
            "host",
            F.posexplode(F.split("text", "\n")).alias("line_no", "line"),
        )
        .filter(_has_word(F.col("line")))
        .withColumns(
            {
                "chars": F.length("line"),
                "line": F.xxhash64("host", normalise_line(F.col("line"))),
            }
        )
    )
    repeated = materialize(
        lines.rows.groupBy("host", "line")
        .agg(F.count_distinct("doc_id").alias("holders"))
        .filter(F.col("holders") > limits.max_line_documents)
    )
    allowed = F.least(
        limits.max_line_share * F.col("count"), F.lit(limits.line_share_ceiling)
    )
    frequent = (
        Grouping.measure(repeated, "host")
        .join(repeated.rows, hosted.groupBy("host").count())
        .filter(F.col("holders") > allowed)
        .select("line", "holders")
    )
    return (
        Grouping.measure(lines, "line")
        .join(lines.rows.drop("host"), frequent, "left")
        .groupBy("doc_id")
        .agg(
            F.expr(
                "collect_list(line_no) FILTER (WHERE holders IS NOT NULL) AS removed"
            ),
            F.expr(
                "sum(if(holders IS NULL, chars, 0)) / sum(chars) AS remaining_share"
            ),
        )
    )


def apply_quality_rules(
    docs: DataFrame, limits: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Measure each document, remove the lines that its host ``source`` repeats, and decide whether it is ``kept``.

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept,
    n_removed_lines, clean_text``. The measures are of the whole text before lines are removed. ``base_failed`` marks
    too few words or too many in repeated windows, and ``kept`` is false for those and for depleted documents.

    A null or empty text measures 0 throughout and fails. Documents without ``source`` form one host. A count right
    at a limit passes. Rows without ``doc_id`` are left out, and of rows that share one, that with the greatest text
    counts. Other columns are ignored. An empty table gives no rows.
    """
    texts = prepare_documents(docs, "source")
    measures = _compute_text_metrics(texts)
    return (
        measures.join(_find_boilerplate_lines(texts, limits), "doc_id", "left")
        .withColumns(
            {
                "removed": F.coalesce("removed", F.array()),
                "lines": F.split("text", "\n"),
            }
        )
        .withColumn(
            "base_failed",
            F.expr(
                f"n_words < {limits.min_words} OR 100 * n_repeat_words > {limits.max_repeat_percent} * n_words"
            ),
        )
        .selectExpr(
            *measures.drop("text").columns,
            "base_failed",
            f"NOT base_failed AND coalesce(remaining_share, 1) >= {limits.min_remaining_share} AS kept",
            "bigint(size(removed)) AS n_removed_lines",
            r"array_join(transform(array_except(sequence(0, size(lines) - 1), removed), at -> lines[at]), '\n')"
            " AS clean_text",
        )
    )
