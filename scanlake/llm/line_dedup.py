"""Removing lines that many documents repeat, word for word or nearly so.

Lines are compared in lower case. Each distinct line has a SimHash of its words,
64 bits that mostly agree for similar lines, cut into blocks. Lines that agree in
one block and in two words drawn at random by their hashes are sorted by SimHash,
and neighbours in that order are candidates. Edit similarity decides: the share of words that need not be changed, added or left out to make
one line of the other. Of each connected group the first occurrence stays.

Some similar lines never meet there. An exact step finds these: few edits leave
most pairs of neighbouring words alone, so similar lines have one of their rarest
pairs in common. Lines that do, and are not connected yet, are compared too.

All work is done with DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scanlake.llm.linking import link, shared_buckets
from scanlake.operators.graph import connected_components
from scanlake.operators.joins import dimension_join
from scanlake.operators.storage import discard, keep

BLOCKS, BLOCK_BITS = 8, 8
# Similar lines differ in about 13 of 64 bits at most; beyond this number the
# blocks' candidates are left to the exact step.
MAX_BITS = 20
SIMILARITY = 0.8
# Shorter lines (headings, closing marks) may stand in any number of documents.
MIN_WORDS, MIN_CHARACTERS = 5, 40
# Edits of longer lines are first counted part by part, at the same share of both
# lines, so that the work for most grows with their length and not with its square.
PART_WORDS = 1024
# Then with few edits allowed, which is quick.
FEW_EDITS = 256
# In buckets up to this size each line is held against all others at once.
SMALL_BUCKET = 64
# Tables of up to so many line ids are sent to every task (about 50 bytes each).
BROADCAST_IDS = 1_000_000


def normalised(text: Column) -> Column:
    """Lower case, with all white space but line feeds as spaces."""
    # Four replacements are faster than one translate, which looks up every character.
    return reduce(lambda t, c: F.replace(t, F.lit(c), F.lit(" ")), "\t\r\x0b\x0c", F.lower(F.coalesce(text, F.lit(""))))


def _long_enough(line: Column, min_words: int) -> Column:
    spaces = F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit("")))
    return (spaces + 1 >= min_words) | (F.length(line) >= MIN_CHARACTERS)


def _digest(line: Column) -> Column:
    return F.unhex(F.md5(line))


def read_lines(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Every line with its place: ``doc``, ``version`` (hash of the text), ``pos`` and ``text``."""
    return (docs.select(docs[key].alias("doc"), F.xxhash64(F.coalesce(docs[text], F.lit(""))).alias("version"),
                        F.posexplode(F.split(normalised(docs[text]), "\n")).alias("pos", "text")).withColumn("text", F.trim("text")))


def _words(line: Column) -> Column:
    return F.array_remove(F.split(line, " "), "")


def distinct_lines(lines: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``id``, ``line`` (digest) and ``text`` of each different line that is long enough."""
    different = lines.where(_long_enough(F.col("text"), min_words)).select("text").distinct()
    return keep(different.select(F.monotonically_increasing_id().alias("id"), _digest(F.col("text")).alias("line"), "text"), "texts")


def line_prints(texts: DataFrame) -> DataFrame:
    """``id``, ``words`` (their number), ``simhash``, the drawn words ``drawn0`` to
    ``drawn7`` and ``odd0`` and ``odd1`` of each line.

    Bits of the words' hashes are counted two to a long, 32 bits apart. Each word
    flips one of the 128 odd bits, so an edit changes two of them at most."""
    words = texts.select("id", F.explode(_words(F.col("text"))).alias("word")).select("id", F.xxhash64("word").alias("h"))
    ones = [F.sum(F.shiftright("h", k).bitwiseAND(F.lit((1 << 32) + 1))).alias(f"ones{k}") for k in range(32)]
    # Flipping some bits of all hashes draws another smallest one.
    drawn = [F.min(F.col("h").bitwiseXOR(F.xxhash64(F.lit(k)))).alias(f"drawn{k}") for k in range(BLOCKS)]
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("h").bitwiseAND(F.lit(63)).cast("int"))
    odd = [F.bit_xor(F.when(F.shiftright("h", 6).bitwiseAND(F.lit(1)) == k, bit).otherwise(F.lit(0).cast("long"))).alias(f"odd{k}") for k in range(2)]
    counted = words.groupBy("id").agg(F.count(F.lit(1)).alias("words"), *ones, *drawn, *odd)
    value = lambda k: F.lit((1 << k) - (1 << 64 if k == 63 else 0))
    low, high = (lambda k: F.col(f"ones{k}").bitwiseAND(F.lit((1 << 32) - 1))), (lambda k: F.shiftright(f"ones{k}", 32))
    bits = [F.when(2 * half(k) > F.col("words"), value(k + up)).otherwise(F.lit(0)) for half, up in ((low, 0), (high, 32)) for k in range(32)]
    return counted.select("id", "words", reduce(Column.bitwiseOR, bits).alias("simhash"), *(f"drawn{k}" for k in range(BLOCKS)), "odd0", "odd1")


def _neighbours(prints: DataFrame) -> DataFrame:
    """Pairs (``a`` < ``b``) of lines that agree in a block and follow each other
    there in the order of their SimHashes."""
    block = lambda k: F.shiftright("simhash", BLOCK_BITS * k).bitwiseAND(F.lit((1 << BLOCK_BITS) - 1))
    keys = [F.xxhash64(F.lit(k), block(k), f"drawn{k}", f"drawn{(k + 3) % BLOCKS}") for k in range(BLOCKS)]
    bucket = Window.partitionBy("bucket").orderBy("simhash", "id")
    return (prints.select(F.explode(F.array(*keys)).alias("bucket"), "id", "simhash")
            .select("id", "simhash", F.lag("id").over(bucket).alias("before"), F.lag("simhash").over(bucket).alias("simhash_before"))
            .where(F.bit_count(F.col("simhash").bitwiseXOR(F.col("simhash_before"))) <= MAX_BITS)
            .select(F.least("id", "before").alias("a"), F.greatest("id", "before").alias("b")).distinct())


def _allowed(words: Column, similarity: float) -> Column:
    """Edits allowed between lines of which the longer has so many words."""
    return F.floor(words * F.lit(round(1 - similarity, 9))).cast("int")  # 1 - 0.8 is a little less than 0.2


def _rare_pairs(line: Column, similarity: float) -> Column:
    """Hashes of a line's rarest pairs of neighbouring words, its ends included.

    An edit breaks two pairs at most. With one pair more than all edits can break
    (and one for a longer partner, which allows more edits), the first pair in this
    order that two similar lines share is among those of both. Long words are rare;
    any order that is the same for all lines would do."""
    words = _words(line)
    before, after = F.concat(F.array(F.lit("")), words), F.concat(words, F.array(F.lit("")))
    length = lambda a, b: F.least(F.octet_length(a) + F.octet_length(b), F.lit(100)).cast("long")
    # Short numbers, as there are many; lines that share one by chance are told apart later.
    pairs = F.zip_with(before, after, lambda a, b: F.xxhash64(a, b).bitwiseAND(F.lit((1 << 40) - 1)) - length(a, b) * F.lit(1 << 40))
    return F.array_distinct(F.slice(F.sort_array(pairs), F.lit(1), 2 * _allowed(F.size(words), similarity) + 2))


def _unconnected(texts: DataFrame, labels: DataFrame, similarity: float) -> DataFrame:
    """``bucket``, ``id`` and ``component`` of lines that share a rare pair with a
    line of another component, and with one of about their length."""
    words = F.size(_words(F.col("text")))
    pairs = (dimension_join(texts, labels, "id", "left", max_rows=BROADCAST_IDS, salts=1)
             .select("id", "component", words.alias("words"), _rare_pairs(F.col("text"), similarity).alias("pairs"))
             # On its own, or the words would be counted again for each pair.
             .select("id", "component", "words", F.explode("pairs").alias("bucket")))
    bucket = Window.partitionBy("bucket").orderBy("words")
    whole = bucket.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # If the next shorter and the next longer line differ too much, all others do.
    close = lambda c: F.abs(F.col("words") - F.col(c)) <= _allowed(F.greatest("words", c), similarity)
    # Most lines have no component yet; its place is filled after the shuffle, which stays small.
    return (pairs.repartition("bucket").withColumn("component", F.coalesce("component", "id"))
            .withColumns({"shorter": F.lag("words").over(bucket), "longer": F.lead("words").over(bucket),
                          "low": F.min("component").over(whole), "high": F.max("component").over(whole)})
            .where((F.col("low") != F.col("high")) & (close("shorter") | close("longer"))).select("bucket", "id", "component"))


def _with_partners(members: DataFrame, possible: Callable[[Column, Column], Column]) -> DataFrame:
    """``members`` (``bucket``, ``id``, ``component``, ``mark``) without those of small
    buckets that no line of another component in the bucket can be similar to."""
    sized = keep(members.withColumn("size", F.count(F.lit(1)).over(Window.partitionBy("bucket"))))
    small = sized.where(F.col("size") <= SMALL_BUCKET)
    others = small.select(F.col("bucket").alias("_bucket"), F.col("component").alias("_component"), F.col("mark").alias("_mark"))
    partner = (F.col("bucket") == F.col("_bucket")) & (F.col("component") != F.col("_component")) & possible(F.col("mark"), F.col("_mark"))
    found = keep(small.join(others, partner, "left_semi").unionAll(sized.where(F.col("size") > SMALL_BUCKET)).select("bucket", "id", "mark"))
    discard(sized)
    return found


def _letters(line: Column) -> Column:
    """One character for each word, so edits of words can be counted quickly:
    a code of four hexadecimal digits from the 51,200 between 1000 and D7FF."""
    codes = F.transform(_words(line), lambda w: F.hex(F.pmod(F.xxhash64(w), F.lit(0xC800)) + 0x1000))
    return F.decode(F.unhex(F.array_join(codes, "")), "UTF-16BE")


def _edits_within(a: str, b: str, similarity: float) -> Column:
    """Whether few enough words differ between two lines given as letters."""
    longest = F.greatest(F.length(a), F.length(b))
    allowed = _allowed(longest, similarity)
    parts = F.ceil(longest / F.lit(PART_WORDS))

    def part(line: str, i: Column) -> Column:
        start, end = (F.floor(F.length(line) * at / parts).cast("int") for at in (i, i + 1))
        return F.substring(line, start + 1, end - start)

    # levenshtein gives -1 beyond the number allowed.
    edits = F.transform(F.sequence(F.lit(0).cast("long"), parts - 1), lambda i: F.call_function("levenshtein", part(a, i), part(b, i), allowed))
    total = F.aggregate(edits, F.lit(0).cast("long"), lambda n, e: n + F.when(e < 0, allowed + 1).otherwise(e))
    # Added words shift the parts that follow, so more parts than one can only
    # say yes. Words that the other line lacks need an edit each.
    lacking = lambda x, y: F.size(F.array_except(F.split(F.col(x), ""), F.split(F.col(y), "")))
    whole = lambda most: F.call_function("levenshtein", F.col(a), F.col(b), most) >= 0
    shifted = (parts > 1) & (lacking(a, b) <= allowed) & (lacking(b, a) <= allowed) & (whole(F.least(allowed, F.lit(FEW_EDITS))) | whole(allowed))
    return (F.abs(F.length(a) - F.length(b)) <= allowed) & ((total <= allowed) | shifted)


def repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = SIMILARITY,
                   min_words: int = MIN_WORDS) -> DataFrame:
    """Every line of every row of ``docs``: ``doc``, ``version``, ``pos``,
    ``dropped``. Rows that repeat id and text are one document here."""
    spark = docs.sparkSession
    lines = read_lines(docs, key, text)
    digest = F.when(_long_enough(F.col("text"), min_words), _digest(F.col("text")))
    places = keep(lines.select("doc", "version", "pos", digest.alias("line")), "lines")
    texts = distinct_lines(lines, min_words)
    prints = keep(line_prints(texts))
    marks = keep(prints.select("id", F.struct("words", "odd0", "odd1").alias("mark")))

    def similar(pairs: DataFrame) -> DataFrame:
        wanted = keep(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct())
        letters = keep(dimension_join(texts, wanted, "id", "left_semi", max_rows=BROADCAST_IDS, salts=1).select("id", _letters(F.col("text")).alias("text")))
        side = lambda c: letters.select(F.col("id").alias(c), F.col("text").alias(f"text_{c}"))
        # Long comparisons of few rows: a fixed number of tasks shares them.
        tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
        near = keep(pairs.join(side("a"), "a").join(side("b"), "b").repartition(tasks, "a", "b")
                    .where(_edits_within("text_a", "text_b", similarity)).select("a", "b"))
        discard(letters, wanted)
        return near

    def possible(a: Column, b: Column) -> Column:
        allowed = _allowed(F.greatest(a["words"], b["words"]), similarity)
        changed = reduce(Column.__add__, (F.bit_count(a[c].bitwiseXOR(b[c])) for c in ("odd0", "odd1")))
        return (F.abs(a["words"] - b["words"]) <= allowed) & (changed <= 2 * allowed)

    pairs = keep(_neighbours(prints))
    discard(prints)
    near = similar(pairs)
    labels = keep(connected_components(near))
    discard(pairs, near)
    rest = keep(_unconnected(texts, labels, similarity))
    partners = _with_partners(rest.join(marks, "id"), possible)
    discard(rest, marks)
    shared = shared_buckets(partners)
    discard(partners)
    groups = texts.join(link(shared, similar, possible, labels), "id", "left").select("line", F.coalesce("component", "id").alias("component"))
    place = F.struct("doc", "version", "pos")
    distinct = keep(places.where("line is not null").groupBy("line").agg(F.min(place).alias("first"), F.max(place).alias("last"))
                    .join(groups, "line"))
    discard(shared, texts)
    keepers = distinct.groupBy("component").agg(F.min("first").alias("keeper"), F.max("last").alias("last")).where("keeper != last")
    keepers = distinct.join(keepers, "component").select("line", "keeper")
    marked = keep(places.join(keepers, "line", "left").select(
        "doc", "version", "pos", (F.col("keeper").isNotNull() & (place != F.col("keeper"))).alias("dropped")))
    discard(places, distinct)
    return marked


def deduplicate_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = SIMILARITY,
                      min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` without repeated lines, plus ``dropped_lines``, their number.

    Of each group of lines that are equal or linked by edit similarities of at
    least ``similarity`` (0.5 or more), the first occurrence stays: that in the smallest
    document id, then in line order. Lines of fewer than ``min_words`` words
    and ``MIN_CHARACTERS`` characters always stay. Every row stays, some with an empty text; a null text stays
    null. Rows that repeat id and text count as one document and keep the same
    lines. Rows without an id come first. All other columns are carried along;
    one named ``dropped_lines`` gives way.
    """
    marks = (repeated_lines(docs, key, text, similarity, min_words).groupBy("doc", "version")
             # A set, as repeated rows bring each line again.
             .agg(F.sort_array(F.collect_set(F.struct("pos", "dropped"))).alias("marks"))
             .withColumn("dropped", F.size(F.filter("marks", lambda m: m["dropped"]))).where("dropped > 0"))
    # The row as one column, so that none of its names can clash.
    rows = docs.select(F.struct("*").alias("row"), docs[key].alias("id"), F.xxhash64(F.coalesce(docs[text], F.lit(""))).alias("hash"))
    joined = rows.join(marks, F.col("hash").eqNullSafe(F.col("version")) & F.col("id").eqNullSafe(F.col("doc")), "left")
    of = lambda c: F.col("row").getField(c)
    left = F.array_join(F.filter(F.split(of(text), "\n"), lambda _, i: ~F.get(F.col("marks"), i)["dropped"]), "\n")
    return joined.select(*((F.when(F.col("dropped") > 0, left).otherwise(of(c)) if c == text else of(c)).alias(c) for c in docs.columns if c != "dropped_lines"),
                         F.coalesce("dropped", F.lit(0)).cast("long").alias("dropped_lines"))
