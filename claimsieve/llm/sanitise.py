"""Remove personal data and secrets, and words that give them away.

Email and IP addresses, card and phone numbers, and access keys are found by pattern. Replacing
them is not enough where a word stands in the same documents as one value again
and again, as the owner's name does. How much such a word reveals is estimated from the corpus:
the pointwise mutual information of word and value, as a share of the value's
own information content, is 1 for a word that occurs only with that value and
near 0 for an ordinary one. Words above a first threshold are generalised,
words above a second one removed, wherever they occur.

All of it runs as DataFrame functions. Repeated groups in the patterns are
possessive, so very long runs of digits or labels need no deep stack, and a
match begins only where a run of its characters does or the last match ended,
so that a long run is read once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsieve.scratch import Scratch

LOCAL = "[A-Za-z0-9._%+-]"
#: Kind, pattern, and a character or pattern that every match needs.
PATTERNS = {
    "email": (rf"(?:(?<!{LOCAL})|\G){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@"),
    "ip": (r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}", r"[0-9]\.[0-9]"),
    "card": (r"[0-9](?:[\x20-]?[0-9])++", r"[0-9][\x20-]?[0-9]"),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]"),
    # A long unbroken value that something is set to, as in: token = "9f86d081..."
    "secret": (r"""(?<=[=:]\x20{0,1}["']{0,1})[A-Za-z0-9+_-][A-Za-z0-9+/_-]{15,}+""", r"""[=:]\x20?["']?[A-Za-z0-9+_-]{8}"""),
}
KINDS = [*PATTERNS, "general", "removed"]
#: A word for the estimate: letters only, and no part of an address.
WORD = r"(?<![\p{L}\p{N}@._%+-])\p{L}++(?![\p{N}@_%+-]|\.\p{L})"
BLOCK = 256
#: Words are compared with so many cells of hashes before they are exchanged.
CELLS = 1 << 18
NO_SPANS = "cast(array() as array<struct<start:int,rank:int,end:int,kind:string,value:string>>)"


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)` with the value computed once: what a function passed to
    transform or filter refers to from outside is computed for each element."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def find_spans(text: Column, pattern: Column, kind: str) -> Column:
    """All matches with start, rank of the kind, end (code points, exclusive),
    kind and value."""
    zipped = F.arrays_zip(F.regexp_extract_all(text, pattern, F.lit(0)).alias("value"), F.split(text, pattern, -1).alias("gap"))
    steps = F.filter(zipped, lambda step: step.value.isNotNull())
    rank = F.lit(KINDS.index(kind))

    def add(state: Column, step: Column) -> Column:
        start = state.at + F.length(step.gap)
        end = start + F.length(step.value)
        span = F.struct(
            start.alias("start"), rank.alias("rank"), end.alias("end"), F.lit(kind).alias("kind"), step.value.alias("value"),
        )
        return F.struct(end.alias("at"), F.concat(state.spans, F.array(span)).alias("spans"))

    # Appending copies an array, so texts with many matches are taken in blocks:
    # first where each block starts, then the matches of each.
    def cut(steps: Column) -> Column:
        last = F.greatest(F.floor((F.size(steps) - 1) / BLOCK), F.lit(0)).cast("int")
        return F.transform(F.sequence(F.lit(0), last), lambda b: F.slice(steps, b * BLOCK + 1, BLOCK))

    def place(blocks: Column) -> Column:
        width = lambda block: F.aggregate(block, F.lit(0), lambda n, step: n + F.length(step.gap) + F.length(step.value))
        starts = F.aggregate(blocks, F.array(F.lit(0)), lambda at, block: F.concat(at, F.array(F.element_at(at, -1) + width(block))))
        return F.flatten(F.zip_with(F.slice(starts, 1, F.size(blocks)), blocks, lambda start, block: F.aggregate(
            block, F.struct(start.alias("at"), F.expr(NO_SPANS).alias("spans")), add, lambda state: state.spans
        )))

    return bind(bind(steps, cut), place)


def is_sound(kind: str, value: Column) -> Column:
    """Whether a match is what it looks like."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})(?:\.|$)){4}$")
    if kind == "card":
        return F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    if kind == "secret":
        return (digits != "") & value.rlike("[A-Za-z]")
    return F.lit(True)


def personal_data(text: Column) -> Column:
    """The sound matches of every kind in order of start and kind."""
    text = F.coalesce(text, F.lit(""))

    def sound(kind: str, pattern: str) -> Column:
        return F.filter(find_spans(text, F.lit(pattern), kind), lambda s: is_sound(kind, s.value))

    kinds = [F.when(text.rlike(needs), sound(kind, pattern)).otherwise(F.expr(NO_SPANS)) for kind, (pattern, needs) in PATTERNS.items()]
    return F.array_sort(F.concat(*kinds))


def words_of(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))


def fingerprints(text: Column) -> list[Column]:
    """Least hashes of the text's runs of three words, which near copies share."""
    run = lambda words: F.transform(words, lambda word, at: F.xxhash64(word, F.get(words, at + 1), F.get(words, at + 2)))
    least = lambda seed: F.array_min(F.transform(bind(words_of(text), run), lambda h: F.xxhash64(h, F.lit(seed))))
    return [least(seed).alias(f"print{seed}") for seed in range(3)]


def disclosing_terms(documents: DataFrame, text: str, least: float, support: int) -> DataFrame:
    """Words that reveal a personal value: term and disclosure (`least` to 1).

    A word counts wherever it stands in a document with the value. It needs
    `support` such documents that differ in each of their fingerprints, so
    copies and near copies of one document are no evidence."""
    # Written tables have a known size, so that Spark can send a small one to the
    # texts instead of moving the texts' words.
    scratch = Scratch(documents.sparkSession, "disclosure")
    key = F.xxhash64(text).alias("_text")
    values = F.array_distinct(F.transform(personal_data(F.col(text)), lambda s: F.lower(s.value)))
    held = scratch.store(
        documents.select(key, F.explode(values).alias("value")).groupBy("_text", "value").agg(F.count("*").alias("copies")), "held"
    )
    often = held.groupBy("value").agg(F.sum("copies").alias("holders"), F.count("*").alias("texts")).where(F.col("texts") >= support)
    held = scratch.store(held.join(scratch.store(often.drop("texts"), "often"), "value"), "often-held")
    texts = documents.select(key, text).join(held.select("_text").distinct(), "_text", "left_semi").dropDuplicates(["_text"])
    words = texts.select("_text", *fingerprints(F.col(text)), F.array_distinct(words_of(F.col(text))).alias("terms"))
    words = scratch.store(words.withColumn("term", F.explode("terms")).drop("terms"), "words")
    # Counted before anything is joined, so that tasks send each word once.
    everywhere = (
        documents.select(F.explode(F.array_distinct(words_of(F.col(text)))).alias("term"))
        .groupBy("term").agg(F.count("*").alias("documents")).where(F.col("documents") >= support)
    )
    frequency = scratch.store(everywhere.join(words.select("term").distinct(), "term"), "frequency")
    total = F.lit(documents.count())
    information = F.log2(total / F.col("holders"))
    # What a word would reveal if it and the value met wherever they can.
    most = F.log2(total / F.greatest("holders", "documents"))
    together = (
        words.join(frequency, "term").join(held, "_text")
        .where((information > 0) & (most >= information * least - 1e-9))
        .groupBy("value", "holders", "term", "documents")
        .agg(F.sum("copies").alias("together"), *[F.count_distinct(f"print{n}").alias(f"print{n}") for n in range(3)])
        .where(F.least("print0", "print1", "print2") >= support)
    )
    mutual = F.log2(total * F.col("together") / (F.col("holders") * F.col("documents")))
    return scratch.store(
        together.groupBy("term").agg(F.max(mutual / information).alias("disclosure")).where(F.col("disclosure") >= least), "terms"
    )


def holding(words: DataFrame, terms: DataFrame) -> DataFrame:
    """The rows of `words` whose `term` is among `terms`, with its disclosure. Most
    other words are left out by a hash of theirs before rows are exchanged."""
    cell = F.pmod(F.xxhash64("term"), F.lit(CELLS)).alias("_cell")
    # At most one number for each cell.
    cells = F.broadcast(terms.select(cell).distinct())
    return words.withColumn("_cell", cell).join(cells, "_cell", "left_semi").drop("_cell").join(terms, "term")


def sanitise(
    documents: DataFrame, row: str = "doc_id", text: str = "text", general_from: float = 0.7, remove_from: float = 0.9,
    support: int = 3,
) -> DataFrame:
    """Add `spans`, everything found in the text in order, and `sanitised`, the
    text with each span replaced by its kind in brackets, or left out where a
    word is to be removed.

    A null text has no spans and stays null. In rows without an id only
    patterns are found. Columns of these two names are replaced.
    """
    documents = documents.drop("spans", "sanitised")
    terms = disclosing_terms(documents, text, general_from, support)
    seen = F.array_distinct(words_of(F.col(text)))
    words_in = documents.where(F.col(row).isNotNull()).select(F.col(row).alias("_row"), F.explode(seen).alias("term"))
    lists = (
        holding(words_in, terms).groupBy("_row")
        .agg(*[
            F.array_join(F.collect_set(F.when(chosen, F.col("term"))), "|").alias(name)
            for name, chosen in (("_general", F.col("disclosure") < remove_from), ("_removed", F.col("disclosure") >= remove_from))
        ])
    )

    lists = Scratch(documents.sparkSession, "revealing").store(lists, "lists")

    def words(column: str, kind: str) -> Column:
        pattern = F.concat(F.lit(r"(?iu)(?<![\p{L}\p{N}@._%+-])(?:"), F.col(column), F.lit(r")(?![\p{L}\p{N}@_%+-]|\.\p{L})"))
        return F.when(F.length(column) > 0, find_spans(F.col(text), pattern, kind)).otherwise(F.expr(NO_SPANS))

    short = lambda s: F.struct(s.start.alias("start"), s.rank.alias("rank"), s.end.alias("end"), s.kind.alias("kind"))
    found = F.concat(personal_data(F.col(text)), words("_general", "general"), words("_removed", "removed"))
    marked = documents.join(lists, documents[row] == lists._row, "left").withColumn("spans", F.array_sort(F.transform(found, short)))

    def replace(state: Column, span: Column) -> Column:
        kept = F.substring(F.col(text), state.at + 1, F.greatest(span.start - state.at, F.lit(0)))
        label = F.when((span.kind == "removed") | (span.end <= state.at), "").otherwise(F.concat(F.lit("["), F.upper(span.kind), F.lit("]")))
        return F.struct(F.greatest(state.at, span.end).alias("at"), F.concat(state.done, kept, label).alias("done"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("done"))
    sanitised = F.aggregate(
        "spans", start, replace, lambda state: F.concat(state.done, F.substring(F.col(text), state.at + 1, F.length(text)))
    )
    return marked.withColumn("sanitised", F.when(F.size("spans") > 0, sanitised).otherwise(F.col(text))).drop("_row", "_general", "_removed")
