"""Quality rules whose limits follow each language and source.

Fixed cutoffs misjudge sources with their own style.  Here every document's
measures go into quantile sketches per (language, source).  Sketches merge, so
a group too small to judge by itself borrows the limits of its language, or of
the whole corpus.  A document is kept if each measure lies within the quartiles
of its group, widened by ``SPREAD`` interquartile ranges and a fixed slack.
All steps are Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystar.llm.frames import bind, broadcast_if_small, checkpointed, words_of

SYMBOLS = "#*$%&|<>"
SPREAD = 3.0
MIN_GROUP = 200

#: Measure -> slack added on both sides of its widened quartiles.
MEASURES = {"word_length": 0.5, "symbol_ratio": 0.1, "dup_line_ratio": 0.4, "repeat_ratio": 0.4}


def _repeated_words(words: Column) -> Column:
    """Number of words inside three-word windows that occur twice or more in the text."""
    def covered(windows: Column) -> Column:
        by_hash = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        repeated = bind(by_hash, lambda s: F.filter(
            s, lambda x, i: (F.get(s, i - 1)["h"] == x["h"]) | (F.get(s, i + 1)["h"] == x["h"])))
        starts = F.array_sort(F.transform(repeated, lambda x: x["at"]))
        lengths = bind(starts, lambda s: F.transform(
            s, lambda at, j: F.least(F.lit(3), F.coalesce(F.get(s, j + 1) - at, F.lit(3)))))
        total = F.aggregate(lengths, F.lit(0).cast("long"), lambda a, x: a + x)
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0).cast("long")).otherwise(total)

    windows = bind(words, lambda w: F.transform(
        F.slice(w, F.lit(1), F.greatest(F.size(w) - 2, F.lit(0))),
        lambda first, i: F.xxhash64(first, F.get(w, i + 1), F.get(w, i + 2))))
    return bind(windows, covered)


def measure(docs: DataFrame, text: str = "text", keys: tuple[str, ...] = ("doc_id", "lang", "source")) -> DataFrame:
    """``keys`` with n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of each text."""
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return (docs.select(*keys, body.alias("_text"), words_of(body).alias("_words"), lines.alias("_lines"))
            .select(*keys,
                    F.size("_words").cast("long").alias("n_words"),
                    F.char_length(F.translate("_text", " \t\n\x0b\x0c\r", "")).cast("long").alias("word_chars"),
                    (F.char_length("_text") - F.char_length(F.translate("_text", SYMBOLS, "")))
                    .cast("long").alias("n_symbols"),
                    (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
                    F.size("_lines").cast("long").alias("n_lines"),
                    _repeated_words(F.col("_words")).alias("n_repeat_words")))


def adaptive_limits(measured: DataFrame, group: tuple[str, str], min_group: int = MIN_GROUP) -> DataFrame:
    """One row per (language, source) with the lowest and highest accepted value of each measure."""
    lang, source = group
    own = checkpointed(measured.groupBy(lang, source).agg(
        F.count(F.lit(1)).alias("n"), *[F.kll_sketch_agg_double(m).alias(m) for m in MEASURES]))
    merged = [F.sum("n").alias("n"), *[F.kll_merge_agg_double(m).alias(m) for m in MEASURES]]
    overall = own.agg(*merged).first()
    by_lang = own.groupBy(F.col(lang).alias("_lang")).agg(*merged)
    joined = own.alias("own").join(by_lang.alias("wide"), F.col(f"own.{lang}").eqNullSafe(F.col("wide._lang")))

    def limits(m: str) -> list[Column]:
        sketch = (F.when(F.col("own.n") >= min_group, F.col(f"own.{m}"))
                  .when(F.col("wide.n") >= min_group, F.col(f"wide.{m}"))
                  .otherwise(F.lit(bytearray(overall[m] or b""))))
        low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
        reach = (high - low) * SPREAD + MEASURES[m]
        return [(low - reach).alias(f"{m}_min"), (high + reach).alias(f"{m}_max")]

    return joined.select(F.col(f"own.{lang}").alias("_lang"), F.col(f"own.{source}").alias("_source"),
                         *[c for m in MEASURES for c in limits(m)])


def judge(docs: DataFrame, id_col: str = "doc_id", text: str = "text", lang: str = "lang",
          source: str = "source", min_words: int = 50, max_repeat_percent: int = 50,
          min_group: int = MIN_GROUP) -> DataFrame:
    """One row per document: its counts, base_failed and kept.

    base_failed: fewer than ``min_words`` words, or more than
    ``max_repeat_percent`` percent of them in repeated windows.  Such documents
    take no part in the sketches.  Null texts count as empty; null languages
    and sources form groups of their own; repeated rows are judged one by one;
    an empty table gives an empty result.  Other columns are ignored."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    measured = checkpointed(
        measure(docs.select(F.col(id_col).alias("id"), F.col(text).alias("text"),
                            F.col(lang).alias("lang"), F.col(source).alias("source")), keys=("id", "lang", "source"))
        .withColumn("base_failed", (F.col("n_words") < min_words)
                    | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")))
        .withColumns({"word_length": F.col("word_chars") / words, "symbol_ratio": F.col("n_symbols") / words,
                      "dup_line_ratio": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
                      "repeat_ratio": F.col("n_repeat_words") / words}))
    limits = checkpointed(adaptive_limits(measured.filter(~F.col("base_failed")), ("lang", "source"), min_group))
    inside = F.lit(True)
    for m in MEASURES:
        inside = inside & F.col(m).between(F.col(f"{m}_min"), F.col(f"{m}_max"))
    same_group = F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source"))
    return (measured.join(broadcast_if_small(limits, F.lit(10)), same_group, "left")
            .select(F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines",
                    "n_repeat_words", "base_failed",
                    (~F.col("base_failed") & F.coalesce(inside, F.lit(False))).alias("kept")))
