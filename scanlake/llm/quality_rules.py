"""Quality rules with thresholds that follow each language and source.

What is normal differs between sources: lists have many short lines, code has
many symbols. A mergeable quantile sketch of each measure is kept for every
language and source; a document is rejected where it lies far outside the
middle half of its group. Small groups use the merged sketches of their
language.

All work is done with DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanlake.operators.joins import dimension_join
from scanlake.operators.storage import new_store, persist, reliable_checkpoint

WINDOW_WORDS = 5
# Each measure and the least spread assumed for it: a group that hardly varies
# still leaves this much room.
MEASURES = {"symbol_share": 0.03, "dup_line_share": 0.1, "repeat_share": 0.05, "mean_word_chars": 1.0}
# Distance from the middle half, in units of its width, at which a document is rejected.
FENCE = 3.0
# Groups with fewer documents use their language's thresholds, unless told otherwise.
MIN_GROUP = 100

_SPACE = " \t\n\x0b\x0c\r"


def _covered(starts: Column) -> Column:
    """Words in windows that begin at these places, in order, each word once."""
    steps = F.transform(starts, lambda x, i: F.least(F.lit(WINDOW_WORDS), F.coalesce(F.get(starts, i + 1), x + WINDOW_WORDS) - x))
    return F.aggregate(steps, F.lit(0).cast("long"), lambda total, x: total + x)


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` plus counts over the whole text: ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines`` (lines equal to an earlier one) and
    ``n_repeat_words`` (words in runs of five that come up again). ``docs`` has
    no columns of these names, nor any that begin with an underscore."""
    names = docs.columns
    whole = F.coalesce(docs[text], F.lit(""))
    trimmed = F.btrim(whole, F.lit(_SPACE))
    lines = F.filter(F.split(whole, "\n"), lambda x: F.btrim(x, F.lit(_SPACE)) != "")
    step = docs.select(
        "*", F.when(trimmed != "", F.split(trimmed, r"[\x20\x09-\x0D]+")).otherwise(F.array().cast("array<string>")).alias("_words"),
        F.regexp_count(whole, F.lit("[#*$%&|<>]")).cast("long").alias("_symbols"), lines.alias("_lines"))
    at = lambda k: F.get("_words", k)
    windows = F.transform(F.sequence(F.lit(0), F.size("_words") - WINDOW_WORDS), lambda i: F.xxhash64(*(at(i + k) for k in range(WINDOW_WORDS))))
    step = step.withColumn("_windows", F.when(F.size("_words") >= WINDOW_WORDS, windows))
    # Texts without a repeated window need no more work.
    placed = F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    step = step.withColumn("_placed", F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), placed))
    twice = F.filter("_placed", lambda x, i: F.coalesce(x["h"] == F.get("_placed", i + 1)["h"], F.lit(False))
                     | F.coalesce(x["h"] == F.get("_placed", i - 1)["h"], F.lit(False)))
    step = step.withColumn("_starts", F.sort_array(F.transform(twice, lambda x: x["i"])))
    return step.select(
        *names, F.size("_words").cast("long").alias("n_words"), F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.col("_symbols").alias("n_symbols"), (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(_covered(F.col("_starts")), F.lit(0)).cast("long").alias("n_repeat_words"), F.size("_lines").alias("_n_lines"))


def _fences(sketches: DataFrame, keys: list[str]) -> DataFrame:
    """The lowest and highest value allowed for each measure."""
    out = [*keys]
    for m, least in MEASURES.items():
        at = lambda q, m=m: F.kll_sketch_get_quantile_double(f"{m}_sketch", F.lit(q))
        room = F.greatest(at(0.75) - at(0.25), F.lit(least)) * FENCE
        out += [(at(0.25) - room).alias(f"{m}_low"), (at(0.75) + room).alias(f"{m}_high")]
    return sketches.select(*out)


def thresholds(measured: DataFrame, min_group: int = MIN_GROUP) -> DataFrame:
    """Fences by ``_lang`` and ``_source``."""
    groups = measured.groupBy("_lang", "_source").agg(
        F.count(F.lit(1)).alias("rows"), *(F.kll_sketch_agg_double(m).alias(f"{m}_sketch") for m in MEASURES))
    groups = reliable_checkpoint(groups)
    languages = groups.groupBy("_lang").agg(*(F.kll_merge_agg_double(f"{m}_sketch").alias(f"{m}_sketch") for m in MEASURES))
    own = _fences(groups.where(F.col("rows") >= min_group), ["_lang", "_source"])
    small = groups.where(F.col("rows") < min_group).select("_lang", "_source").join(_fences(languages, ["_lang"]), "_lang")
    return own.unionByName(small)


def judge(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source",
          carry: list[str] | None = None, min_group: int = MIN_GROUP) -> DataFrame:
    """``docs`` plus the counts of :func:`measure`, ``base_failed`` and ``kept``.

    ``base_failed``: fewer than 10 words, or more than a fifth of them in runs
    of five words that come up again. Other documents are kept if every
    measure lies within the fences of their group. A null text has no words and
    fails. A null language or source is a group of its own, shared with the
    empty string. All rows stay; columns named like new ones give way to them.
    ``carry`` names the columns of ``docs`` to return, by default all. Groups of
    fewer than ``min_group`` documents use the limits of their whole language.
    """
    new = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    names = [c for c in (docs.columns if carry is None else carry) if c not in new]
    # The carried columns as one, so that none of their names can clash.
    row = F.struct(*names) if names else F.lit(None)
    measured = measure(docs.select(row.alias("row"), docs[text].alias("text"), docs[lang].alias("lang"), docs[source].alias("source")))
    share = lambda a, b: F.col(a) / F.greatest(F.col(b), F.lit(1))
    measured = measured.select(
        "row", *new[:5], ((F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))).alias("base_failed"),
        share("n_symbols", "word_chars").alias("symbol_share"), share("n_dup_lines", "_n_lines").alias("dup_line_share"),
        share("n_repeat_words", "n_words").alias("repeat_share"), share("word_chars", "n_words").alias("mean_word_chars"),
        F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("_lang"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("_source"))
    measured = persist(measured, f"{new_store(docs.sparkSession, 'quality-rules')}/measured")
    fences = thresholds(measured.where("not base_failed"), min_group)
    judged = dimension_join(measured, fences, ["_lang", "_source"], "left", materialize=True)
    inside = F.lit(True)
    for m in MEASURES:
        inside = inside & F.col(m).between(F.col(f"{m}_low"), F.col(f"{m}_high"))
    return judged.select(*(F.col("row").getField(c).alias(c) for c in names), *new[:6], (~F.col("base_failed") & F.coalesce(inside, F.lit(False))).alias("kept"))
