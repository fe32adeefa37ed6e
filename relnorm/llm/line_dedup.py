"""Near-duplicate lines by a segment-partition edit join, and their removal from texts.

Two lines are alike if at most one word has to be inserted, deleted or replaced to turn one into
the other, however long the word is. So nearly half of a line, from its first or its last word on,
is the same in a line that is alike, and only lines that share such an end with another go further.
A line is cut into one segment more than words may differ, so one half at least survives unchanged in
a line that is alike. The changed half is cut in the same way again,
so that three quarters survive in all: copies of one long line with several changed words each
share many halves, but hardly ever three quarters. An index holds these by the line's number of
words; each line looks up what can match a line of its own length or one word less. Candidates are
verified by a bit-parallel edit distance over a band around the diagonal: each line against the most
common ones of its lists. Lists with lines that are still apart are cut down to single words, so
that all lines of a list are alike and no pairs have to be compared.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relnorm.llm.candidates import is_marked, link_lists, marked_ids, shared_lists
from relnorm.llm.shingle_join import shared_least, shingle_sets
from relnorm.llm.spans import SpanHashes, gathered, mixed, text_chunks, word_hashes, word_spans
from relnorm.session import materialize

#: Words that differ between two lines that are alike.
EDITS = 1
#: Segments of a line: the halves, each cut again.
SEGMENTS = (EDITS + 1) ** 2
#: With fewer words, another word makes another line, so only the same words count as a repeat.
LEAST_WORDS = 10
#: Shorter lines repeat by chance and are left alone.
LEAST_CHARS = 20
#: Only a text with a larger share of lines from one earlier document is compared with it as a whole.
COPIED = 0.5
_INDEXED, _PROBE = 0, 1


class _Lines:
    """Lines as spans of hashed words, with a code of the words of each."""

    def __init__(self, words: np.ndarray, start: np.ndarray, size: np.ndarray):
        self.words, self.start, self.size = words, start, size
        self.hashes = SpanHashes(words)
        self.code = self.hashes(start, start + size).astype(np.int64)

    def unseen(self, seen: set[int], among: np.ndarray | None = None) -> np.ndarray:
        """Rows of lines that are not in `seen` yet; adds them."""
        rows = []
        for row in (np.arange(len(self.code)) if among is None else np.flatnonzero(among)).tolist():
            if (code := int(self.code[row])) not in seen:
                seen.add(code)
                rows.append(row)
        return np.array(rows, np.int64)

    def ends(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Keys of nearly half of each line, from either end, and which of them count.

        A changed word leaves one half as it was, so lines that are alike have a key in common. A
        line also has the keys of one with a word less, if these are of another length.
        """
        start, stop, size = self.start[rows], self.start[rows] + self.size[rows], self.size[rows]
        keys, counts = [], []
        for shorter in range(EDITS + 1):
            part = _end_words(size - shorter)
            keys += [self.hashes(start, start + part), ~self.hashes(stop - part, stop)]
            counts += [(size - shorter >= LEAST_WORDS) & ((part != _end_words(size)) | (shorter == 0))] * 2
        return np.stack(keys, axis=1).astype(np.int64), np.stack(counts, axis=1)


class _TextLines(_Lines):
    """The lines of a chunk of texts, if long enough, with their text, number and characters."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, least_chars: int):
        word_starts, word_ends, _ = word_spans(data, bounds)
        breaks = np.flatnonzero(data == 0x0A)
        first = np.searchsorted(word_starts, np.sort(np.concatenate([bounds[:-1], breaks + 1])))
        stop = np.append(first[1:], len(word_starts))
        spoken = first < stop
        first, stop = first[spoken], stop[spoken]
        starts, ends = word_starts[first], word_ends[stop - 1]
        inner = np.flatnonzero((data & 0xC0) == 0x80)  # bytes that continue a character
        chars = ends - starts - np.searchsorted(inner, ends) + np.searchsorted(inner, starts)
        long = chars >= least_chars
        first, stop, starts, self.chars = first[long], stop[long], starts[long], chars[long]
        self.text = np.searchsorted(bounds, starts, "right") - 1
        self.number = np.searchsorted(breaks, starts) - np.searchsorted(breaks, bounds[self.text]) + 1
        super().__init__(word_hashes(data, word_starts, word_ends), first, stop - first)


def _end_words(size: np.ndarray) -> np.ndarray:
    """Half the words of a line, rounded down to three binary digits so that most lines of similar length agree."""
    half = size // 2
    cut = np.maximum(np.frexp(half)[1] - 3, 0)
    return half >> cut << cut


def _without(lines: _Lines, rows: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A key of each line without its words from `begin` to `end`: what is left, and where the gap is."""
    start, size = lines.start[rows], lines.size[rows]
    place = mixed(begin.astype(np.uint64) << np.uint64(32) | (size - end + begin).astype(np.uint64))
    return mixed(lines.hashes(start, start + begin) + mixed(lines.hashes(start + end, start + size) ^ place)).astype(np.int64)


def _keys(lines: _Lines, rows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, int, np.ndarray, np.ndarray]]:
    """Row, key, role, and begin and end of the segment left out, for each segment of the lines.

    A line also looks for lines with one word less: the segment that it leaves out is longer by
    that word then.
    """
    for shorter in range(EDITS + 1):
        own = rows[lines.size[rows] - shorter >= LEAST_WORDS]
        size = lines.size[own] - shorter
        for i in range(SEGMENTS):
            begin, end = size * i // SEGMENTS, size * (i + 1) // SEGMENTS
            salt = mixed((size * SEGMENTS + i).astype(np.uint64)).astype(np.int64)
            yield own, _without(lines, own, begin, end + shorter) ^ salt, _PROBE if shorter else _INDEXED, begin, end + shorter


def edit_distance(one: Sequence, other: Sequence, most: int = EDITS) -> int:
    """Edits that turn one string or list into the other, or `most` + 1 if there are more.

    Column by column, the band of 2 * most + 1 cells around the diagonal is held as two bit
    vectors: where a cell is one more, or one less, than the cell above it.
    """
    if len(one) < len(other):
        one, other = other, one
    distance = len(one) - len(other)
    if distance > most:
        return most + 1
    begin = next((i for i, (a, b) in enumerate(zip(one, other)) if a != b), len(other))
    end = next((i for i, (a, b) in enumerate(zip(reversed(one), reversed(other[begin:]))) if a != b), len(other) - begin)
    one, other = one[begin : len(one) - end], other[begin : len(other) - end]
    where: dict = {}
    for i, item in enumerate(one):
        where[item] = where.get(item, 0) | 1 << i
    band, end = (1 << 2 * most + 1) - 1, 1 << most + distance
    less = (1 << most + 1) - 1  # rows above the first are filled so that the first counts up
    more = band ^ less
    for column, item in enumerate(other, 1):
        less, more = less >> 1, more >> 1 | 1 << 2 * most
        equal, shift = where.get(item, 0), column - most - 1
        equal = (equal >> shift if shift > 0 else equal << -shift) & band
        same = ((equal & more) + more ^ more) | equal | less  # as its upper left neighbour
        distance += not same & end
        if distance > most:
            return most + 1
        right_more, right_less = (less | ~(same | more)) << 1 | 1, (more & same) << 1
        more, less = (right_less | ~(same | right_more)) & band, same & right_more & band
    return distance


def _likely_lines(documents: DataFrame, ends: DataFrame, least_chars: int) -> DataFrame:
    """(id, words) of the lines that share one of the keys `ends` (id, key) with another line.

    A line comes once from each task that finds it. A few others may be among them.
    """
    shared = ends.repartition("key").groupBy("key").agg(F.min("id").alias("least"), F.max("id").alias("most")).where("least != most")
    bits = documents.sparkSession.sparkContext.broadcast(marked_ids(shared.select(F.col("key").alias("id"))))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for _, data, bounds in text_chunks(batch.column("text")):
                lines = _TextLines(data, bounds, least_chars)
                keys, counts = lines.ends(np.arange(len(lines.code)))
                rows = lines.unseen(seen, (is_marked(bits.value, keys) & counts).any(axis=1))
                if len(rows):
                    words = pa.array(gathered(lines.words, lines.start[rows], lines.size[rows]).astype(np.int64))
                    stops = np.concatenate([[0], np.cumsum(lines.size[rows])]).astype(np.int32)
                    yield pa.RecordBatch.from_pydict({"id": pa.array(lines.code[rows]), "words": pa.ListArray.from_arrays(stops, words)})

    return materialize(documents.select("text").mapInArrow(read, "id long, words array<long>"))


def _read_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[_Lines]:
    """The lines of (id, words) rows."""
    for batch in batches:
        words = batch.column("words")
        stops = words.offsets.to_numpy().astype(np.int64)
        yield _Lines(words.flatten().to_numpy().astype(np.uint64), stops[:-1] - stops[0], np.diff(stops))


def _similar(lines: DataFrame, pairs: DataFrame) -> DataFrame:
    """Those pairs (node, to) of line codes whose lines are alike."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = [edit_distance(a, b) <= EDITS for a, b in zip(batch.column("one").to_pylist(), batch.column("other").to_pylist())]
            yield batch.select(["node", "to"]).filter(pa.array(near, pa.bool_()))

    lines = lines.dropDuplicates(["id"])
    both = pairs.join(lines.toDF("node", "one"), "node").join(lines.toDF("to", "other"), "to")
    return both.select("node", "to", "one", "other").mapInArrow(verify, "node long, to long")


def _one_word_apart(lines: DataFrame, lists: DataFrame) -> DataFrame:
    """Links (node, to) between lines of the same list (key, id) that are alike.

    Each line is listed once without each word of the segment that its list leaves out, and once
    with a gap between any two. Lines that are the same then differ in that word at most.
    """
    marks = lists.select("id").union(lists.select("key")).distinct()
    bits = lines.sparkSession.sparkContext.broadcast(marked_ids(marks))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for lines in _read_lines(batches):
            for rows, key, role, begin, end in _keys(lines, lines.unseen(seen, is_marked(bits.value, lines.code))):
                held = is_marked(bits.value, key)
                rows, begin, end = rows[held], begin[held], end[held]
                for word in (1, 0) if role == _INDEXED else (1,):
                    places = end - begin + 1 - word
                    own = np.repeat(rows, places)
                    at = np.arange(len(own)) - np.repeat(np.cumsum(places) - places - begin, places)
                    yield pa.RecordBatch.from_pydict({"key": pa.array(_without(lines, own, at, at + word)), "node": pa.array(lines.code[own])})

    same = materialize(lines.mapInArrow(cut, "key long, node long").distinct())
    first = same.groupBy("key").agg(F.min("node").alias("to"), F.max("node").alias("last")).where("to != last").select("key", "to")
    return same.join(first, "key").where("node != to").select("node", "to").distinct()


def _groups(lines: DataFrame) -> DataFrame:
    """(node, component) of the codes of all `lines` (id, words) that are like another."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lines in _read_lines(batches):
            for rows, key, role, _, _ in _keys(lines, np.arange(len(lines.code))):
                yield pa.RecordBatch.from_pydict({
                    "key": pa.array(key), "role": pa.array(np.full(len(key), role, np.int8)),
                    "n": pa.array(lines.size[rows].astype(np.int32)), "id": pa.array(lines.code[rows]),
                })

    return link_lists(
        shared_lists(lines.mapInArrow(index, "key long, role byte, n int, id long")),
        lambda pairs: _similar(lines, pairs),
        F.col("one.role") == _INDEXED,
        hubs_each=None,
        link_rest=lambda apart: _one_word_apart(lines, apart),
    )


def repeated_lines(documents: DataFrame, least_chars: int = LEAST_CHARS) -> DataFrame:
    """All lines of (doc_id, text) rows that repeat an earlier line, exactly or nearly.

    Returns doc_id, text_code (a hash of the whole text), line_no (from 1), chars, and
    first_doc_id and first_line_no: where the first line of its group stands, by doc_id and
    line number. Lines are compared word by word, whatever white space is between; those of fewer
    than `least_chars` characters without outer white space, and NULL texts, give nothing. Rows with the same doc_id and text
    count once. Lines of rows without a doc_id come before others.
    """
    doc_id = documents.schema["doc_id"].dataType.simpleString()

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for row, data, bounds in text_chunks(batch.column("text")):
                lines = _TextLines(data, bounds, least_chars)
                texts = pa.array(lines.text + row)
                keys, counts = lines.ends(np.arange(len(lines.code)))
                new = np.zeros((len(keys), 1), bool)
                new[lines.unseen(seen)] = True
                counts &= new
                stops = np.concatenate([[0], np.cumsum(counts.sum(axis=1))]).astype(np.int32)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id").take(texts), "text_code": batch.column("text_code").take(texts),
                    "line_no": pa.array(lines.number.astype(np.int32)), "chars": pa.array(lines.chars.astype(np.int32)), "id": pa.array(lines.code),
                    "ends": pa.ListArray.from_arrays(stops, pa.array(keys[counts])),
                })

    coded = documents.select("doc_id", "text", F.xxhash64("text").alias("text_code"))
    schema = f"doc_id {doc_id}, text_code long, line_no int, chars int, id long, ends array<long>"
    located = materialize(coded.mapInArrow(locate, schema))
    groups = _groups(_likely_lines(documents, located.select("id", F.explode("ends").alias("key")), least_chars))

    # Lines that stand alone, most of them, go before places are compared.
    repeated = located.groupBy("id").count().join(groups, F.col("id") == F.col("node"), "left").where("count > 1 OR component IS NOT NULL")
    grouped = materialize(located.drop("ends").join(repeated.select("id", F.coalesce("component", "id").alias("group")), "id"))
    place = F.struct("doc_id", "line_no", "text_code")
    heads = grouped.groupBy("group").agg(F.min(place).alias("head"))
    return grouped.join(heads, "group").where(~place.eqNullSafe(F.col("head"))).select(
        "doc_id", "text_code", "line_no", "chars", F.col("head.doc_id").alias("first_doc_id"), F.col("head.line_no").alias("first_line_no")
    ).distinct()


def _by_text(repeats: DataFrame) -> DataFrame:
    """One row per text: its repeated lines in order, and their characters."""
    line = F.struct("line_no", "first_doc_id", "first_line_no")
    return repeats.groupBy("doc_id", "text_code").agg(F.array_sort(F.collect_list(line)).alias("repeats"), F.sum("chars").alias("repeated_chars"))


def _with_repeats(texts: DataFrame, repeats: DataFrame) -> DataFrame:
    """(doc_id, text_code, ...) rows with `found`: the text's repeats and repeated_chars, NULL where no line repeats."""
    found = _by_text(repeats).select(
        F.col("doc_id").alias("found_id"), F.col("text_code").alias("found_code"), F.struct("repeats", "repeated_chars").alias("found")
    )
    same = texts["doc_id"].eqNullSafe(found["found_id"]) & (texts["text_code"] == found["found_code"])
    return texts.join(found, same, "left").drop("found_id", "found_code")


def _text_left(text: str) -> Column:
    """The column `text` without the lines in `found`."""
    drop = F.transform("found.repeats", lambda line: line["line_no"])
    kept = F.filter(F.split(text, "\n"), lambda line, i: ~F.array_contains(drop, i + 1))
    return F.when(F.col("found").isNull(), F.col(text)).otherwise(F.array_join(kept, "\n"))


def _near_copies(documents: DataFrame, repeats: DataFrame) -> DataFrame:
    """(copy_id, copy_code) of texts similar to what is left of the earlier document that most of their lines are from."""
    other = repeats.where("first_doc_id != doc_id").groupBy("doc_id", "text_code", "first_doc_id").agg(F.sum("chars").alias("chars"))
    main = other.groupBy("doc_id", "text_code").agg(F.max(F.struct("chars", "first_doc_id")).alias("main"))
    coded = documents.select("doc_id", "text", F.xxhash64("text").alias("text_code"))
    sizes = coded.select("doc_id", "text_code", F.length("text").alias("size")).distinct()
    likely = main.join(sizes, ["doc_id", "text_code"]).where(F.col("main.chars") > COPIED * F.col("size"))
    likely = materialize(likely.select(F.col("doc_id").alias("copy_id"), F.col("text_code").alias("copy_code"), F.col("main.first_doc_id").alias("source")))
    ids = likely.select(F.explode(F.array("copy_id", "source")).alias("id"))
    bits = documents.sparkSession.sparkContext.broadcast(marked_ids(ids.select(F.xxhash64("id").alias("id"))))

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(is_marked(bits.value, batch.column("mark").to_numpy())))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = []
            for pair in zip(batch.column("text").to_pylist(), batch.column("left").to_pylist()):
                one, both = len(pair[0].encode()), "".join(pair).encode()
                owner, codes = shingle_sets(np.frombuffer(both, np.uint8), np.array([0, one, len(both)]))
                sizes = np.bincount(owner, minlength=2).tolist()
                near.append(min(sizes) > 0 and sum(sizes) - len(np.unique(codes)) >= shared_least(*sizes))
            yield batch.select(["copy_id", "copy_code"]).filter(pa.array(near, pa.bool_()))

    marks = coded.select("*", F.xxhash64("doc_id").alias("mark"))
    texts = marks.mapInArrow(marked, marks.schema)  # so that few other texts are moved for the joins
    copies = likely.join(texts, (F.col("copy_id") == F.col("doc_id")) & (F.col("copy_code") == F.col("text_code"))).select(*likely.columns, "text")
    sources = _with_repeats(texts, repeats).select(F.col("doc_id").alias("source"), _text_left("text").alias("left"))
    pairs = copies.join(sources.where("left IS NOT NULL"), "source").select("copy_id", "copy_code", "text", "left")
    return pairs.mapInArrow(compare, likely.select("copy_id", "copy_code").schema).distinct()


def drop_repeated_lines(documents: DataFrame) -> DataFrame:
    """Remove lines that repeat an earlier one from the texts; all rows and other columns stay.

    A text that is a near copy of one earlier document stays as it is, so that it can be told as
    such. This needs ids: copies of documents without one, or without one themselves, lose the lines.
    """
    repeats = materialize(repeated_lines(documents))
    copies = _near_copies(documents, repeats)
    whole = (repeats["doc_id"] == copies["copy_id"]) & (repeats["text_code"] == copies["copy_code"])
    rows = documents.select("doc_id", F.xxhash64("text").alias("text_code"), F.struct(*documents.columns).alias("row"))
    rows = _with_repeats(rows, repeats.join(copies, whole, "left_anti"))  # the only step that moves all texts
    return rows.select(*((_text_left("row.text") if c == "text" else F.col("row")[c]).alias(c) for c in documents.columns))


def dedup_document_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents with repeated lines: which lines, and where the first of each group stands.

    repeats is an array of (line_no, first_doc_id, first_line_no); documents without any have an empty one.
    """
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    coded = documents.select("doc_id", F.xxhash64("text").alias("text_code"))  # so that no text is moved
    return _with_repeats(coded, repeated_lines(documents)).select(
        "doc_id",
        F.coalesce(F.size("found.repeats"), F.lit(0)).alias("n_repeated"),
        F.coalesce("found.repeated_chars", F.lit(0)).alias("repeated_chars"),
        F.coalesce("found.repeats", F.array()).alias("repeats"),
    )
