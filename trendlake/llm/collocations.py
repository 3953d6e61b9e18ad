"""Find words that occur together more often than their own frequencies suggest.

Phrases are counted by dynamic itemset counting (Brin et al., 1997). The texts
are dealt into shards, which are scanned in turn, over and over. Words are counted
from the first scan on. A longer phrase joins in at the next shard as soon as the
phrases it starts and ends with have been seen often enough, and leaves when it has
been counted in every shard once. So phrases of all lengths are counted together,
and long ones only where they can be frequent.

These scans read and count hashes, which take a fraction of the room of the texts.
Phrases that share a hash are counted together, so none is missed. A last scan
counts the phrases found by their words, which gives the exact numbers.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from trendlake.llm.common import stored
from trendlake.session import new_run_folder, remove_own_folder, shuffle_files_removed

# A-Z in lower case, the characters that end a piece as line breaks, tabs as spaces.
FOLDED = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\x0b\x0c\r\t", b"abcdefghijklmnopqrstuvwxyz" + b"\n" * 9 + b" ")
NEVER = 255
MIXER = np.uint64(0x9E3779B97F4A7C15)
KEY_BITS = 40   # of a phrase's hash; the first 8 of them choose its part of the counts
LOW = np.uint64(0xFFFFFFFF)
PART_BITS = 10  # of a hash; they choose the list in which a phrase is passed on with others
CODED = "lang string, shard int, n long, codes binary"
TALLIES = "start int, part int, counts binary"
MERGED = TALLIES + ", often binary"
COUNTS = "lang string, phrase string, words int, n long"
LISTS = "lang string, part int, words int, phrase string, n array<int>"


def _parts(text: bytes, size: int) -> Iterator[bytes]:
    """The text in parts of limited size, divided only between pieces."""
    at = 0
    while len(text) - at > size:
        end = text.rfind(b"\n", at, at + size) + 1 or text.find(b"\n", at + size) + 1 or len(text)
        yield text[at:end]
        at = end
    yield text[at:]


def _folded_parts(batches: Iterator[pa.RecordBatch], part_bytes: int) -> Iterator[tuple[str, bytes]]:
    """The texts of each language, folded and joined to parts of at most about ``part_bytes``.

    Texts wait for others of their language while all that wait fill less than four parts.
    """
    held, sizes = {}, Counter()

    def flush(lang):
        del sizes[lang]
        for part in _parts(b"\n".join(held.pop(lang)).translate(FOLDED), part_bytes):
            yield lang, part

    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"]):
            lang, text = lang.as_py(), text.as_py()
            if lang in held and sizes[lang] + len(text) >= part_bytes:
                yield from flush(lang)
            held.setdefault(lang, []).append(text)
            sizes[lang] += len(text) + 1
            if sizes.total() >= 4 * part_bytes:
                yield from flush(max(sizes, key=sizes.get))
    for lang in sorted(held):
        yield from flush(lang)


def _word_hashes(words: pa.Array) -> np.ndarray:
    """A hash of 32 bits for each word, none of them empty."""
    if not len(words):
        return np.zeros(0, np.uint32)
    offsets = np.frombuffer(words.buffers()[1], np.int32)[words.offset:][:len(words) + 1]
    chars, sizes = np.frombuffer(words.buffers()[2], np.uint8)[offsets[0]:offsets[-1]], np.diff(offsets)
    powers = np.cumprod(np.full(sizes.max(), MIXER))
    first = offsets[:-1] - offsets[0]
    code = np.add.reduceat(chars * powers[np.arange(len(chars)) - np.repeat(first, sizes)], first) * MIXER
    return ((code ^ (code >> np.uint64(29))) * MIXER >> np.uint64(32)).astype(np.uint32)


def split_words(text: bytes) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """The words of a folded text: the number of each in the list of different words, that list,
    and a code for each that holds its hash and, in the lowest bit, whether it starts a piece."""
    chars = np.frombuffer(text, np.uint8)
    inside = (chars != 32) & (chars != 10)
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    offsets = np.zeros(len(starts) + 1, np.int32)
    np.cumsum(ends - starts, out=offsets[1:])
    found = pa.Array.from_buffers(pa.string(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(chars[inside])]).dictionary_encode()
    ids, known = found.indices.to_numpy(), found.dictionary
    codes = _word_hashes(known)[ids] & np.uint32(0xFFFFFFFE)
    first = np.searchsorted(starts, np.flatnonzero(chars == 10))
    codes[first[first < len(codes)]] |= np.uint32(1)
    codes[:1] |= np.uint32(1)
    return ids, known, codes


def due_phrases(codes: np.ndarray, lang: str, longest: int, starts: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each number of words, the hashes of the phrases at each place and the steps from which they are counted.

    ``starts`` holds the step from which a frequent phrase lets longer ones be counted, by the first bits of its hash.
    """
    slot = np.uint64(KEY_BITS - (len(starts).bit_length() - 1))
    joined = (codes & np.uint32(1)) == 0   # to the word before
    words = (codes >> np.uint32(1)).astype(np.uint64)

    def mixed(before, word):
        code = (before ^ word) * MIXER
        return (code ^ (code >> np.uint64(32))) * MIXER

    code = mixed(np.uint64(crc32(lang.encode()) << 31), words)
    start = np.zeros(len(codes), np.uint8)
    for size in range(1, min(longest, len(codes)) + 1):
        if size > 1:
            since = np.maximum(starts[key >> slot], start)  # another phrase may have marked the slot before this one was counted
            start = np.maximum(since[:-1], since[1:])
            if size == 2:  # longer phrases hold such pairs
                start[~joined[1:]] = NEVER
            code = mixed(code[:-1], words[size - 1:])
        key = code >> np.uint64(64 - KEY_BITS)
        yield size, key, start


def _summed(keys: np.ndarray, n: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Different ones of sorted ``keys``, with their number or the sum of ``n``."""
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)])
    return keys[first], np.diff(first, append=len(keys)) if n is None else np.add.reduceat(n, first)


def _packed(keys: np.ndarray, n: np.ndarray) -> bytes:
    """Sorted hashes of 32 bits and their counts, in a form that compresses well: as the steps
    from one hash to the next, which are small, with the highest bytes of all numbers side by side."""
    numbers = np.stack([np.diff(keys, prepend=keys.dtype.type(0)), n]).astype(np.uint32)
    return numbers.view(np.uint8).reshape(2, -1, 4).swapaxes(1, 2).tobytes()


def _unpacked(packed: pa.Scalar) -> np.ndarray:
    """Numbers that hold a hash in their upper half and its count in the lower one."""
    chars = np.frombuffer(packed.as_buffer(), np.uint8)
    steps, n = chars.reshape(2, 4, len(chars) // 8).swapaxes(1, 2).copy().view(np.uint32)[:, :, 0]
    return (np.cumsum(steps, dtype=np.uint64) << np.uint64(32)) | n


def _encode(shards: int, part_bytes: int):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        for lang, text in _folded_parts(batches, part_bytes):
            codes = split_words(text)[2]
            yield pa.RecordBatch.from_arrays([pa.array([lang]), pa.array([shard % shards], pa.int32()), pa.array([len(codes)]),
                                              pa.array([codes.tobytes()], pa.binary())], ["lang", "shard", "n", "codes"])
            shard += 1
    return encode


def _tally(step: int, shards: int, longest: int, min_count: int, table):
    """Count the hashes that are due in this step: a row for each start and part, with sorted hashes and their numbers.

    Hashes whose slot is marked as frequent are left out, as more counts of them change nothing.
    """
    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slot = np.uint64(KEY_BITS - (len(table.value).bit_length() - 1))
        for batch in batches:
            for lang, codes in zip(batch["lang"], batch["codes"]):
                due = []
                for _, key, start in due_phrases(np.frombuffer(codes.as_buffer(), np.uint32), lang.as_py(), longest, table.value):
                    now = (start <= step) & (step < start.astype(np.int32) + shards)
                    key, start = key[now], start[now]
                    rare = table.value[key >> slot] == NEVER
                    due.append(key[rare] | (start[rare].astype(np.uint64) << np.uint64(KEY_BITS)))
                keys = np.concatenate(due) if due else np.zeros(0, np.uint64)
                if not len(keys):
                    continue
                keys.sort()
                keys, n = _summed(keys)
                group = (keys >> np.uint64(32)).astype(np.int32)
                first = np.flatnonzero(np.diff(group, prepend=-1))
                counts = [_packed(*some) for some in zip(np.split(keys & LOW, first[1:]), np.split(np.minimum(n, min_count), first[1:]))]
                yield pa.RecordBatch.from_arrays([pa.array(group[first] >> 8), pa.array(group[first] & 255), pa.array(counts, pa.binary())],
                                                 ["start", "part", "counts"])
    return tally


def _merge(min_count: int, slots: int):
    """Add up the counts of one part of the hashes, and mark the slots of those seen ``min_count`` times.

    Only the others are passed on, as they may still become frequent.
    """
    size = max(slots >> 8, 1)
    slot = np.uint64(32 - (size.bit_length() - 1))

    def merge(rows: pa.Table) -> pa.Table:
        starts, out, often = rows["start"].to_numpy(), [], np.zeros(size, bool)
        for start in np.unique(starts):
            packed = np.concatenate([_unpacked(c) for c in rows["counts"].filter(pa.array(starts == start))])
            packed.sort()
            keys, n = _summed(packed >> np.uint64(32), packed & LOW)
            often[keys[n >= min_count] >> slot] = True
            out.append((start, _packed(keys[n < min_count], n[n < min_count])))
        marks = [np.packbits(often).tobytes()] + [None] * (len(out) - 1)
        return pa.table({"start": pa.array([s for s, _ in out], pa.int32()), "part": pa.array([rows["part"][0].as_py()] * len(out), pa.int32()),
                         "counts": pa.array([c for _, c in out], pa.binary()), "often": pa.array(marks, pa.binary())})
    return merge


def count_part(text: bytes, lang: str, longest: int, starts: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Count the phrases of a folded text that ``starts`` marks as frequent, by their words. Phrases of one length come in order."""
    ids, known, codes = split_words(text)
    order = pc.sort_indices(known)
    known, ids = known.take(order), np.argsort(order)[ids]
    slot = np.uint64(KEY_BITS - (len(starts).bit_length() - 1))
    for words, key, start in due_phrases(codes, lang, longest, starts):
        at = np.flatnonzero((start != NEVER) & (starts[key >> slot] != NEVER))
        if not len(at):
            continue
        exact, span = ids[at].astype(np.int64), len(known)
        for i in range(1, words):
            if span * len(known) >= 1 << 62:
                exact, span = np.unique(exact, return_inverse=True)[1], len(at)
            exact, span = exact * len(known) + ids[at + i], span * len(known)
        _, first, n = np.unique(exact, return_index=True, return_counts=True)
        phrases = pc.binary_join_element_wise(*[known.take(pa.array(ids[at[first] + i])) for i in range(words)], " ")
        part = (key[at[first]] >> np.uint64(KEY_BITS - PART_BITS)).astype(np.int16)
        yield pa.RecordBatch.from_arrays([pa.repeat(lang, len(n)), phrases, pa.repeat(pa.scalar(words, pa.int32()), len(n)), pa.array(n), pa.array(part)],
                                         ["lang", "phrase", "words", "n", "part"])


def _count(longest: int, part_bytes: int, table):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, text in _folded_parts(batches, part_bytes):
            yield from count_part(text, lang, longest, table.value)
    return count


def _list(longest: int, part_bytes: int, table):
    """Count phrases and gather them in lists: a row for each part, with a phrase a line, and their counts.

    Phrases stay in order, so neighbours begin alike and take little room once compressed.
    """
    count = _count(longest, part_bytes, table)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in count(batches):
            part = found["part"].to_numpy()
            order = np.argsort(part, kind="stable")
            first = np.flatnonzero(np.diff(part[order], prepend=-1))
            offsets = pa.array(np.append(first, len(part)), pa.int32())
            phrases, n = (pa.ListArray.from_arrays(offsets, column.take(pa.array(order))) for column in (found["phrase"], found["n"].cast("int32")))
            yield pa.RecordBatch.from_arrays([found["lang"][:len(first)], pa.array(part[order[first]]).cast("int32"), found["words"][:len(first)],
                                              pc.binary_join(phrases, "\n"), n], ["lang", "part", "words", "phrase", "n"])
    return gather


def frequent_phrases(docs: DataFrame, longest: int = 3, min_count: int = 10, shards: int = 3, slots: int = 1 << 26,
                     part_bytes: int = 1 << 22) -> tuple[DataFrame, DataFrame]:
    """Every phrase of up to ``longest`` words that occurs ``min_count`` times in a language, and the words of each language.

    Frequent phrases are looked up in a table of ``slots`` bytes, a power of two. Where
    two share a slot, some phrases are counted that can't be frequent; no count
    changes. A task counts about ``part_bytes`` of text at a time, which bounds its memory.
    """
    if longest * shards >= NEVER:
        raise ValueError("too many shards")
    if slots < 1 or slots & (slots - 1) or slots > 1 << KEY_BITS:
        raise ValueError("slots must be a power of two")
    spark = docs.sparkSession
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    dealt = new_run_folder(spark, "phrase-shards")
    texts.mapInArrow(_encode(shards, part_bytes), CODED).write.option("parquet.page.size.row.check.min", 1).partitionBy("shard").parquet(dealt)
    coded = spark.read.schema(CODED).parquet(dealt)
    totals = stored(coded.groupBy("lang").agg(F.sum("n").alias("n")).filter("n > 0"), "word-totals")

    starts, last, step, counts, folder = np.full(slots, NEVER, np.uint8), 0, 0, None, None
    while step < min(last, (longest - 1) * shards) + shards:
        table = spark.sparkContext.broadcast(starts)
        found = coded.filter(F.col("shard") == step % shards).select("lang", "codes").mapInArrow(_tally(step, shards, longest, min_count, table), TALLIES)
        if counts is not None:
            found = found.unionByName(counts.filter(F.col("start") > step - shards).drop("often"))
        written, old = new_run_folder(spark, "phrase-counts"), folder
        found.groupBy("part").applyInArrow(_merge(min_count, slots), MERGED).write.parquet(written)
        table.destroy()
        counts, folder = spark.read.schema(MERGED).parquet(written), written
        if old:
            remove_own_folder(spark, old)
        step += 1
        for row in counts.filter("often is not null").select("part", "often").collect():  # one bit for each slot
            part = starts[row["part"] * slots >> 8:][:max(slots >> 8, 1)]
            new = (np.unpackbits(np.frombuffer(row["often"], np.uint8))[:len(part)] == 1) & (part == NEVER)
            part[new] = step
            last = step if new.any() else last
    remove_own_folder(spark, folder)
    remove_own_folder(spark, dealt)
    table = spark.sparkContext.broadcast(starts)
    # Texts are counted in turns, so that the disk holds the lists of one turn at a time and the sums of those before.
    folder = new_run_folder(spark, "phrase-sums")
    for turn in range(shards):
        some = texts.filter(F.pmod(F.xxhash64("text"), F.lit(shards)) == turn)
        lists = some.mapInArrow(_list(longest, part_bytes, table), LISTS).repartition("part").withColumn("phrase", F.split("phrase", "\n"))
        found = lists.select("lang", "part", "words", F.inline(F.arrays_zip("phrase", "n")))  # all counts of a phrase are in lists of one part
        found.groupBy("part", "lang", "phrase", "words").agg(F.sum("n").alias("n")).drop("part").write.mode("append").parquet(folder)
    exact = spark.read.schema(COUNTS).parquet(folder).groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n"))
    phrases = stored(exact.filter(F.col("n") >= min_count), "frequent-phrases")
    remove_own_folder(spark, folder)
    table.destroy()
    return phrases, totals


def collocations(docs: DataFrame, longest: int = 3, min_count: int = 10, contained_percent: int = 50, top: int = 2000, shards: int = 3) -> DataFrame:
    """The ``top`` phrases of each language whose parts occur together most.

    Texts are divided at punctuation and line breaks, and then at spaces and tabs;
    A-Z are lower-cased. A phrase that occurs a times is cut into two parts with
    counts l and r where a * a / (l * r) is lowest. A phrase is left out if a
    longer one holds it in at least ``contained_percent`` of its occurrences.
    Columns: lang, rank, phrase, a, l, r, n (words of the language) and the score
    in millionths.

    A null lang counts as ``und`` and a null text as empty. Repeated rows count
    each time; ids only deal texts into shards. A language without frequent
    phrases has no rows, and neither has an empty table.
    """
    with shuffle_files_removed(docs.sparkSession):
        phrases, totals = frequent_phrases(docs, longest, min_count, shards)
    longer = phrases.filter("words > 1")
    words = F.split("phrase", " ")

    def part(start: Column, size: Column) -> Column:
        return F.array_join(F.slice(words, start, size), " ")

    # The part counts are at least the phrase's own, so all of them are among the frequent phrases.
    cuts = longer.select("lang", "phrase", "words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.withColumns({"head": part(F.lit(1), F.col("k")), "tail": part(F.col("k") + 1, F.col("words") - F.col("k"))})
    for name, count in (("head", "l"), ("tail", "r")):
        cuts = cuts.join(phrases.select("lang", F.col("phrase").alias(name), F.col("n").alias(count)), ["lang", name])
    wide = cuts.withColumns({c: F.col(c).cast("decimal(38,0)") for c in ("a", "l", "r")})
    scored = wide.withColumn("score", F.expr("(1000000 * a * a) div (l * r)")).select(
        "lang", "phrase", "words", *[F.col(c).cast("long").alias(c) for c in ("a", "l", "r")], "k", "score")
    lowest = scored.groupBy("lang", "phrase", "words", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    size = F.explode(F.sequence(F.lit(2), F.col("words") - 1))
    inside = (longer.filter("words > 2").select("lang", "phrase", "words", "n", size.alias("size"))
              .select("lang", "n", F.explode(F.transform(F.sequence(F.lit(1), F.col("words") - F.col("size") + 1), lambda i: part(i, F.col("size")))).alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("n").alias("within")))
    kept = lowest.join(inside, ["lang", "phrase"], "left").filter(F.coalesce(100 * F.col("within") < contained_percent * F.col("a"), F.lit(True)))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
