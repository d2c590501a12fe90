"""Removal of repeated passages by content-defined chunks of lines.

A text is cut into lines: at line ends and, since texts often hold a paragraph in one long line, after each
clause. Where a clause is long, a hash of each word marks about every ``MEAN_WORDS``-th as a further end. A hash
that rolls over the hashes of neighbouring lines then chooses which lines end a chunk. So the ends depend on nearby
text alone, and a passage is cut the same way wherever it stands, also after inserted lines or amid a paragraph.

Of each chunk that occurs several times in the corpus, the first occurrence (by document id, then position) stays.
A run of later occurrences is compared, byte for byte, with the text of the first occurrences, and followed to the
passage's edges: the words before and after the run are compared with those around the first occurrence, until
they differ. What repeats goes if it has at least ``MIN_PASSAGE`` bytes; shorter phrases may repeat.

The work is built-in expressions only. A hash of 64 bits finds chunks that may be equal; a run in which the
bytes differ stays. Of the texts, only first occurrences and what is around them move to other documents, once for
each run. Chunks are grouped with partial results before the shuffle, so a passage shared by a third of all
documents is a few rows.

Null and empty texts stay as they are. A document that is all repeats gets an empty text;
white space at the end of a cut text goes. Rows equal in id and text are one document and
keep or lose the same passages. Chunks without any letter or digit never count as repeats.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sirocco.session import saved

# In bytes, so that scripts with more meaning in a character have shorter passages; about 17 English words.
MIN_PASSAGE = 100
# Shorter chunks are often alike by chance. A passage is followed from longer ones only.
MIN_CHUNK = 20
# Clauses of this many bytes are cut within too.
LONG_CLAUSE = 200
MEAN_WORDS = 6
# Lines whose hashes decide together whether the last of them ends a chunk. Two in three do, so that a passage of few lines holds a whole chunk.
WINDOW = 2
# Up to and with punctuation or a line end, and white space.
LINE = r"[^\p{Po}\n]*[\p{Po}\n]*\s*"
LINE_END = r"[\p{Po}\n]\s*$"
# Letters without case count as words, since many of their scripts have no spaces.
WORD = r"[^\s\p{Lo}]*\p{Lo}?\s*"
# A sign amid a word, as in a number, ends no chunk.
WORD_END = r"[\s\p{Lo}\u3001-\u3002\uFF01-\uFF1F]"


def _trimmed(x: Column) -> Column:
    return F.rtrim(x, F.lit(" \r\n"))


def _named(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of the value, which is worked out once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _found(text: Column, pattern: str) -> Column:
    """The text cut into the pattern's matches, which follow each other without gaps."""
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


def _joined(parts: Column, start: Column, end: Column) -> Column:
    """The parts from ``start`` up to but without ``end``, counted from 0, as one text."""
    return F.array_join(F.slice(parts, start + 1, F.greatest(end - start, F.lit(0))), "")


def _grouped(parts: Column, is_end: Callable[[Column], Column]) -> Column:
    """The parts joined to longer ones, each up to a part whose number, counted from 1, is an end."""
    ends = F.filter(F.sequence(F.lit(1), F.size(parts)), lambda i: (i == F.size(parts)) | is_end(i))
    return _named(ends, lambda found: F.transform(found, lambda end, i: _joined(parts, F.coalesce(F.get(found, i - 1), F.lit(0)), end)))


def _lines(text: Column) -> Column:
    long = lambda x: F.octet_length(x) >= LONG_CLAUSE
    cut = lambda words: _grouped(words, lambda i: F.pmod(F.xxhash64(F.rtrim(F.get(words, i - 1))), F.lit(MEAN_WORDS)) == 0)
    parts = lambda x: F.when(long(x), _named(_found(x, WORD), cut)).otherwise(F.array(x))
    return _named(_found(text, LINE), lambda lines: F.when(F.exists(lines, long), F.flatten(F.transform(lines, parts))).otherwise(lines))


def line_chunks(text: Column) -> Column:
    """The text's chunks in order, as an array; joined they are the text."""

    def cut(lines: Column) -> Column:
        rolling = lambda hashes, i: F.xxhash64(*(F.get(hashes, i - k) for k in range(WINDOW, 0, -1)))
        return _named(F.transform(lines, lambda x: F.xxhash64(F.rtrim(x))), lambda hashes: _grouped(
            lines, lambda i: (F.pmod(rolling(hashes, i), F.lit(3)) > 0) & F.right(F.get(lines, i - 1), F.lit(1)).rlike(WORD_END)))

    return _named(_lines(text), cut)


def _text_hash(text: Column) -> Column:
    """Tells rows of equal ids apart."""
    return F.hash(text)


def _chunk_key(chunk: Column) -> Column:
    """Equal for equal chunks, and rarely for others."""
    return F.xxhash64(chunk)


def _stretches(repeats: Column) -> Column:
    """The runs of neighbouring repeats, cut where their first occurrences don't follow each other.

    A run reaches from its first to its last chunk that is long enough. Each stretch tells where it starts (``at``) and its ``source``:
    the first occurrence, its number of chunks (``length``), and how many chunks before and after it may belong to the passage. These are
    0 but at the run's ends. A whole equal chunk would be in the run, so the passage ends in the next one, or in the lines
    before it that decide where it starts.
    """
    at = lambda i: F.get(repeats, i)
    indexes = F.sequence(F.lit(0), F.size(repeats) - 1)
    starts = F.filter(indexes, lambda i: (i == 0) | (at(i)["at"] > at(i - 1)["at"] + 1))
    ends = F.filter(indexes, lambda i: (i == F.size(repeats) - 1) | (at(i + 1)["at"] > at(i)["at"] + 1))

    def cut(run: Column, first: Column, last: Column) -> Column:
        """The stretches of a run that starts and ends with a long chunk, amid repeats from ``first`` to ``last``."""
        size = F.size(run)
        chunk = lambda i: F.get(run, i)
        follows = lambda a, b: (a["id"].eqNullSafe(b["id"])) & (a["text_hash"] == b["text_hash"]) & (a["chunk"] + 1 == b["chunk"])
        heads = F.filter(F.sequence(F.lit(0), size - 1), lambda i: (i == 0) | ~follows(chunk(i - 1)["earliest"], chunk(i)["earliest"]))

        def stretch(found: Column, head: Column, i: Column) -> Column:
            end = F.coalesce(F.get(found, i + 1), size)
            source = F.struct(
                chunk(head)["earliest"].alias("earliest"), (end - head).alias("length"),
                F.when(head == 0, chunk(head)["at"] - first + WINDOW + 1).otherwise(0).alias("before"),
                F.when(end == size, last - chunk(size - 1)["at"] + WINDOW + 1).otherwise(0).alias("after"))
            return F.struct(chunk(head)["at"].alias("at"), source.alias("source"))

        return _named(heads, lambda found: F.transform(found, lambda head, i: stretch(found, head, i)))

    def of_run(run: Column) -> Column:
        inner = F.slice(repeats, run["s"] + 1, run["e"] - run["s"] + 1)
        long = F.filter(F.sequence(run["s"], run["e"]), lambda i: at(i)["long"])
        between = lambda found: F.slice(repeats, F.get(found, F.lit(0)) + 1, F.get(found, F.size(found) - 1) - F.get(found, F.lit(0)) + 1)
        return F.when(F.exists(inner, lambda x: x["long"]), _named(_named(long, between), lambda x: cut(x, at(run["s"])["at"], at(run["e"])["at"]))).otherwise(F.array())

    return F.flatten(F.transform(F.arrays_zip(starts.alias("s"), ends.alias("e")), of_run))


def _bytes_of(chunks: Column, start: Column, length: Column) -> Column:
    """The text of neighbouring chunks, to be compared. Chunks are equal if only spaces at their ends differ."""
    return F.array_join(F.transform(F.slice(chunks, start + 1, length), lambda x: F.rtrim(x)), " ")


def repeated_chunks(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc, stretches``: for each document with repeated chunks the stretches of their runs, in order.

    Each comes with the text of its first occurrence (``same``), and at a run's ends with the text before or after that.
    """
    docs = docs.select(F.col(id_column).alias("id"), _text_hash(F.col(text)).alias("text_hash"), F.col(text).alias("text"))
    units = docs.select("id", "text_hash", F.posexplode(line_chunks(F.col("text"))).alias("at", "chunk")).withColumn("chunk", F.rtrim("chunk"))
    units = units.filter(F.col("chunk").rlike(r"[\p{L}\p{N}]")).select(
        "id", "text_hash", "at", (F.octet_length("chunk") >= MIN_CHUNK).alias("long"), _chunk_key(F.col("chunk")).alias("key"))
    # Read twice below; cutting the texts takes longer than writing the keys.
    units = saved(units, "chunks")
    place = F.struct("id", "text_hash", F.col("at").alias("chunk"))
    earliest = saved(units.groupBy("key").agg(F.min(place).alias("earliest"), F.count("*").alias("n")).filter("n > 1").select("key", "earliest"), "first-chunks")
    later = units.join(earliest, "key").filter(~place.eqNullSafe(F.col("earliest")))
    repeats = later.groupBy("id", "text_hash").agg(F.array_sort(F.collect_set(F.struct("at", "long", "earliest"))).alias("repeats"))
    stretches = saved(repeats.select("id", "text_hash", F.explode(_stretches(F.col("repeats"))).alias("x")).select("id", "text_hash", "x.*"), "stretches")

    # Each text around a first occurrence is read once, however many documents repeat it.
    wanted = stretches.select("source").distinct().groupBy(F.col("source.earliest.id").alias("first_id"), F.col("source.earliest.text_hash").alias("first_hash")).agg(
        F.collect_list("source").alias("sources"))
    first = docs.join(wanted.hint("merge"), docs["id"].eqNullSafe(wanted["first_id"]) & (docs["text_hash"] == wanted["first_hash"]))

    def texts(chunks: Column, source: Column) -> Column:
        start = source["earliest"]["chunk"]
        end = start + source["length"]
        return F.struct(
            source.alias("source"), _bytes_of(chunks, start, source["length"]).alias("same"),
            _joined(chunks, F.greatest(start - source["before"], F.lit(0)), start).alias("before"), _joined(chunks, end, end + source["after"]).alias("after"))

    around = _named(line_chunks(F.col("text")), lambda chunks: F.transform("sources", lambda x: texts(chunks, x)))
    around = saved(first.select(F.explode(around).alias("x")).select("x.*").distinct(), "first-texts")
    found = F.struct("at", F.col("source.length").alias("length"), (F.col("source.before") > 0).alias("first"), (F.col("source.after") > 0).alias("last"), "same", "before", "after")
    return stretches.select(F.struct("id", "text_hash").alias("doc"), "at", "source").join(around, "source").groupBy("doc").agg(
        F.array_sort(F.collect_list(found)).alias("stretches"))


def _repeated_words(words: Column, others: Column, line_ends: Callable[[Column], Column]) -> Column:
    """How many words at the start of a list belong to the passage, given those around its first occurrence.

    They are equal but for white space after them. Lines often begin or end alike by chance, so part of a line
    counts only from ``MIN_CHUNK`` bytes. ``line_ends`` tells whether a line ends after so many words.
    """
    same = F.zip_with(words, others, lambda a, b: _trimmed(a).eqNullSafe(_trimmed(b)))
    equal = _named(same, lambda x: F.least(F.coalesce(F.nullif(F.array_position(x, F.lit(False)), F.lit(0)) - 1, F.size(x)).cast("int"), F.size(words)))

    def counted(n: Column) -> Column:
        whole = F.array_max(F.filter(F.sequence(F.lit(0), n), lambda k: (k == 0) | (k == F.size(words)) | line_ends(k)))
        return _named(whole, lambda k: F.when(F.octet_length(_joined(words, k, n)) >= MIN_CHUNK, n).otherwise(k))

    return _named(equal, counted)


def _without(chunks: Column, stretches: Column) -> Column:
    """The chunks' text without the passages around the runs that the stretches make up."""
    words = lambda x: _found(x, WORD)

    def run(first: Column, last: Column) -> Column:
        inside = lambda x: (x["at"] >= first["at"]) & (x["at"] <= last["at"])
        differs = lambda x: inside(x) & (_bytes_of(chunks, x["at"], x["length"]) != x["same"])
        return F.struct(
            first["at"].alias("start"), (last["at"] + last["length"]).alias("end"),
            first["before"].alias("before"), last["after"].alias("after"), (~F.exists(stretches, differs)).alias("equal"))

    lasts = F.filter(stretches, lambda x: x["last"])
    runs = _named(lasts, lambda found: F.transform(F.filter(stretches, lambda x: x["first"]), lambda first, i: run(first, F.get(found, i))))

    def judged(runs: Column, run: Column, i: Column) -> Column:
        """Whether the run goes, and how many characters before and after it go with it."""
        gap_before = _joined(chunks, F.coalesce(F.get(runs, i - 1)["end"], F.lit(0)), run["start"])
        gap_after = _joined(chunks, run["end"], F.coalesce(F.get(runs, i + 1)["start"], F.size(chunks)))
        # No more can be equal than there is around the first occurrence, but for white space.
        near = lambda text: F.length(text) + MIN_CHUNK
        before, after = F.reverse(words(F.right(gap_before, near(run["before"])))), words(F.left(gap_after, near(run["after"])))
        repeated = lambda own, others, line_ends: _named(own, lambda x: _joined(x, F.lit(0), _repeated_words(x, others, lambda k: line_ends(x, k))))
        # The words before the run stand in reverse; only their size counts.
        found = F.struct(
            repeated(before, F.reverse(words(run["before"])), lambda x, k: F.get(x, k).rlike(LINE_END)).alias("before"),
            repeated(after, words(run["after"]), lambda x, k: F.get(x, k - 1).rlike(LINE_END)).alias("after"))
        size = lambda x: F.octet_length(x["before"]) + F.octet_length(_joined(chunks, run["start"], run["end"])) + F.octet_length(x["after"])
        result = lambda goes, before, after: F.struct(goes.alias("goes"), before.alias("before"), after.alias("after"))
        stays = result(F.lit(False), F.lit(0), F.lit(0))
        return F.when(run["equal"], _named(found, lambda x: F.when(size(x) >= MIN_PASSAGE, result(F.lit(True), F.length(x["before"]), F.length(x["after"]))).otherwise(stays))).otherwise(stays)

    def rest(runs: Column, passages: Column) -> Column:
        def kept(i: Column) -> Column:
            """The text before a run, or after the last one, and the run if it stays."""
            run, gone = F.get(runs, i), F.coalesce(F.get(passages, i - 1)["after"], F.lit(0))
            gap = _joined(chunks, F.coalesce(F.get(runs, i - 1)["end"], F.lit(0)), F.coalesce(run["start"], F.size(chunks)))
            left = _named(gap, lambda x: x.substr(gone + 1, F.greatest(F.length(x) - gone - F.coalesce(F.get(passages, i)["before"], F.lit(0)), F.lit(0))))
            return F.when(F.get(passages, i)["goes"] == F.lit(False), F.concat(left, _joined(chunks, run["start"], run["end"]))).otherwise(left)

        return F.array_join(F.transform(F.sequence(F.lit(0), F.size(runs)), kept), "")

    return _named(runs, lambda runs: _named(F.transform(runs, lambda run, i: judged(runs, run, i)), lambda passages: rest(runs, passages)))


def remove_repeated_chunks(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with later occurrences of repeated passages cut from ``text``."""
    row = F.struct(*(F.col(f"`{x}`") for x in docs.columns)).alias("row")
    # One key, in which null ids are equal. The passages are grouped by it, so their texts move once for the grouping and the join.
    keyed = docs.select(row, F.struct(F.col(id_column).alias("id"), _text_hash(F.col(text)).alias("text_hash")).alias("doc"))
    # The passages grow with the corpus, so they are never broadcast.
    joined = keyed.join(repeated_chunks(docs, id_column, text).hint("merge"), "doc", "left")
    old = F.col(f"row.`{text}`")
    cut = _named(line_chunks(old), lambda chunks: _without(chunks, F.col("stretches")))
    cut = _named(cut, lambda x: F.when(F.octet_length(x) < F.octet_length(old), _trimmed(x)).otherwise(old))
    new = F.when(F.col("stretches").isNull(), old).otherwise(cut)
    return joined.select(*(new.alias(x) if x == text else F.col(f"row.`{x}`") for x in docs.columns))
