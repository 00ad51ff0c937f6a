"""Token ids of documents in files compressed by a Re-Pair grammar.

The ids of consecutive documents make a shard. In each shard the frequent pairs of neighbouring
ids are replaced by new symbols, again and again, until none is found that saves space. A shard's row in the
files holds the rules, how many ids each new symbol stands for, the symbols that are left, and where each document
ends; so any stretch of ids can be read by expanding only the symbols that it touches.

Word-based tokenizers encode each word apart, so every distinct word is given to the tokenizer once
for each task's process.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from agora.llm.ranges import numbered_ranges
from agora.session import new_output_dir
from agora.sources.sinks import write_table

END = 1
#: Ids in a shard, unless one document has more.
SHARD = 1 << 21
#: A pair that occurs less often in a shard saves nothing: its rule takes 12 bytes, and each use saves 4.
LEAST = 4
#: Pairs are counted in at most so many cells; of those that share a cell, one waits for the next pass.
CELL_BITS = 20
#: Words whose ids a process remembers.
KNOWN_WORDS = 250_000
#: ASCII punctuation behind a Latin letter, where every word ends. (Not behind İ: its lower case ends in a mark.)
AFTER_LETTER = r"([A-Za-zÀ-ÖØ-öø-įı-ɏ])([!-/:-@\[-`{-~])"

FILES = "part int, place int, ids array<long>, ends array<long>, base int, rules binary, lengths binary, symbols binary"


def read_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """The tokenizer's file, read by Spark and sent to every executor (a vocabulary has a fixed size)."""
    return spark.sparkContext.broadcast(spark.read.text(path, wholetext=True).first().value)


@cache
def _tokenizer(definition: str) -> tuple[tuple[Tokenizer, Tokenizer], np.ndarray, bool, list[dict[str, bytes]]]:
    """The tokenizer and one for words of a-z, which ids end a word, whether case matters, and the ids of words used lately and before.

    Most tokenizers neither change nor split words of a-z, so these can go to the model as they are. Where the words of the
    vocabulary show that this one does, it encodes all words itself.
    """
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    suffix = json.loads(definition)["model"].get("end_of_word_suffix")
    ends = np.zeros(max(tokenizer.get_vocab().values()) + 1, bool)
    if suffix:
        ends[[id_ for token, id_ in tokenizer.get_vocab().items() if token.endswith(suffix)]] = True
    quick = Tokenizer(tokenizer.model)
    quick.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    words = " ".join(word for token in tokenizer.get_vocab() if _a_to_z(word := token.removesuffix(suffix or "")))
    same = quick.encode(words).ids == tokenizer.encode(words, add_special_tokens=False).ids
    return (tokenizer, quick if same else tokenizer), ends, tokenizer.encode("A").ids != tokenizer.encode("a").ids, [{}, {}]


def _a_to_z(word: str) -> bool:
    return word.isascii() and word.isalpha() and word.islower()


def _learn(tokenizers: tuple[Tokenizer, Tokenizer], ends: np.ndarray, known: dict[str, bytes], words: set[str]) -> None:
    """Add the ids of ``words`` to ``known``: those of letters only in one go, the others each on its own."""
    tokenizer, quick = tokenizers
    simple = [word for word in words if _a_to_z(word)]
    words = words.difference(simple)
    rest = []
    for plain, by in (simple, quick), ([word for word in words if word.isalpha()], tokenizer):
        ids = np.array(by.encode_batch_fast([" ".join(plain)], add_special_tokens=False)[0].ids, np.uint32)
        bounds = [0, *(4 * np.flatnonzero(ends[ids]) + 4).tolist()]
        if len(bounds) == len(plain) + 1:
            every = ids.tobytes()
            known.update({word: every[a:b] for word, a, b in zip(plain, bounds, bounds[1:])})
        else:
            rest += plain
    rest += [word for word in words if not word.isalpha()]
    for word, one in zip(rest, tokenizer.encode_batch_fast(rest, add_special_tokens=False)):
        known[word] = np.array(one.ids, np.uint32).tobytes()


def encode(texts: pa.Array, definition: str, end: int = END) -> list[np.ndarray]:
    """The ids of each text without special tokens, with ``end`` behind them; a null text counts as empty.

    The tokenizer must be one that encodes words and punctuation apart and leaves white space out.
    """
    tokenizers, ends, case, memory = _tokenizer(definition)
    column = pc.replace_substring(pc.fill_null(texts.cast(pa.large_string()), ""), "\n", " ")
    # Only A-Z: other letters are left to the tokenizer's own rules.
    column = column if case else pc.ascii_lower(column)
    split = pc.split_pattern(pc.replace_substring_regex(column, AFTER_LETTER, r"\1 \2"), " ")
    words = split.flatten().dictionary_encode()
    distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
    if len(memory[0]) > KNOWN_WORDS // 2:
        memory[:] = {}, memory[0]
    known, before = memory
    found = list(map(known.get, distinct))
    missing = [i for i, ids in enumerate(found) if ids is None]
    if missing:
        words_left = [distinct[i] for i in missing]
        known.update({word: before[word] for word in words_left if word in before})
        _learn(tokenizers, ends, known, {word for word in words_left if word not in known})
        for i, word in zip(missing, words_left):
            found[i] = known[word]
    every = np.frombuffer(b"".join(found), np.uint32)
    sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
    at = words.indices.to_numpy()
    stops = np.concatenate([[0], np.cumsum(sizes[at])])
    # Each word's ids are copied from where they stand among those of the distinct words.
    ids = every[np.arange(stops[-1]) + np.repeat((np.cumsum(sizes) - sizes)[at] - stops[:-1], sizes[at])]
    bounds = stops[split.offsets.to_numpy()].tolist()
    return [np.append(ids[a:b], np.uint32(end)) for a, b in zip(bounds, bounds[1:])]


def compress(ids: np.ndarray, least: int = LEAST) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """``(base, rules, lengths, symbols)``: symbol ``base + i`` stands for the pair ``rules[i]``, ``lengths[i]`` ids in all."""
    base = int(ids.max()) + 1 if len(ids) else 0
    symbols, rules = ids.astype(np.uint32), [np.empty((0, 2), np.uint32)]
    lengths, top = [np.ones(base, np.uint32)], base
    # Places of pairs that are still to be counted: all, then those with a new symbol and those that had no cell.
    places = np.arange(max(0, len(symbols) - 1))
    while len(places):
        left, right = symbols[places], symbols[places + 1]
        # Few places need few cells.
        bits = min(CELL_BITS, len(places).bit_length() + 1)
        cells = (left * np.uint32(0x9E3779B1) ^ right * np.uint32(0x85EBCA77)) * np.uint32(0xC2B2AE3D) >> np.uint32(32 - bits)
        pairs = left.astype(np.uint64) << np.uint64(32) | right
        chosen = np.zeros(1 << bits, np.uint64)
        chosen[cells] = pairs
        fits = chosen[cells] == pairs
        counts = np.bincount(cells[fits], minlength=1 << bits)
        often = fits & (counts[cells] >= least)
        at = np.flatnonzero(often)
        # Of pairs that overlap, every other one is taken, from the left.
        runs = np.flatnonzero(np.diff(places[at], prepend=-2) != 1)
        at = at[(np.arange(len(at)) - np.repeat(runs, np.diff(runs, append=len(at)))) % 2 == 0]
        used = np.bincount(cells[at], minlength=1 << bits)
        frequent = np.flatnonzero(used >= least)
        at = at[used[cells[at]] >= least]
        if not len(at):
            places = places[~fits]
            continue
        number = np.zeros(1 << bits, np.uint32)
        number[frequent] = top + np.arange(len(frequent), dtype=np.uint32)
        made = np.stack([chosen[frequent] >> np.uint64(32), chosen[frequent] & np.uint64(0xFFFFFFFF)], 1).astype(np.uint32)
        every = np.concatenate(lengths)
        lengths = [every, every[made].sum(1, dtype=np.uint32)]
        rules.append(made)
        top += len(frequent)
        taken = places[at]
        symbols[taken] = number[cells[at]]
        open_ = np.zeros(len(symbols), bool)
        open_[places[~fits | often]] = open_[taken] = True
        open_[taken[taken > 0] - 1] = True
        kept = np.ones(len(symbols), bool)
        kept[taken + 1] = False
        symbols, open_ = symbols[kept], open_[kept]
        places = np.flatnonzero(open_[:-1])
    return base, np.concatenate(rules), np.concatenate(lengths)[base:], symbols


def _expanded(base: int, rules: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """``ids`` with every new symbol replaced by its pair, until none is left."""
    while (new := ids >= base).any():
        places = np.cumsum(new + 1) - (new + 1)
        wider = np.empty(len(ids) + int(new.sum()), np.uint32)
        wider[places] = ids
        pairs = rules[ids[new] - base]
        wider[places[new]], wider[places[new] + 1] = pairs[:, 0], pairs[:, 1]
        ids = wider
    return ids


def expand(base: int, rules: np.ndarray, lengths: np.ndarray, symbols: np.ndarray, start: int = 0, stop: int | None = None) -> np.ndarray:
    """The ids from ``start`` to ``stop``, by expanding only the symbols that hold them, each different one once."""
    sizes = np.ones(len(symbols), np.int64)
    new = symbols >= base
    sizes[new] = lengths[symbols[new] - base]
    ends = np.cumsum(sizes)
    stop = int(ends[-1]) if stop is None and len(ends) else stop or 0
    first, last = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left") + 1
    skipped = int(ends[first - 1]) if first else 0
    ids, sizes, new = symbols[first:last], sizes[first:last], new[first:last]
    used = np.zeros(len(rules), bool)
    used[ids[new] - base] = True
    numbers = np.flatnonzero(used)
    # Every id that is its own symbol, then what each used rule stands for.
    found = np.concatenate([np.arange(base, dtype=np.uint32), _expanded(base, rules, (numbers + base).astype(np.uint32))])
    begins = np.arange(base + len(rules))
    begins[base + numbers] = base + np.cumsum(lengths[numbers], dtype=np.int64) - lengths[numbers]
    every = found[np.arange(int(sizes.sum())) + np.repeat(begins[ids] - (np.cumsum(sizes) - sizes), sizes)]
    return every[start - skipped:stop - skipped]


def write(docs: DataFrame, tokenizer: Broadcast, path: str, id_col: str = "doc_id", text_col: str = "text", shard: int = SHARD) -> None:
    """Write the ids of all documents, in ascending order of their id, to new token files at ``path``.

    A null text counts as empty. Rows that repeat an id are all written, one behind the other in no certain order.
    """
    count = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = numbered_ranges(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), "id", count)
    rows = rows.repartitionById(count, F.col("part")).sortWithinPartitions("part", "id").select("part", "id", "text")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, tokens, size, at, place = [], [], 0, None, 0

        def row() -> pa.RecordBatch:
            base, rules, lengths, symbols = compress(np.concatenate(tokens))
            return pa.RecordBatch.from_pylist([{
                "part": at, "place": place, "ids": ids, "ends": np.cumsum([len(t) for t in tokens]).tolist(), "base": base,
                "rules": rules.tobytes(), "lengths": lengths.tobytes(), "symbols": symbols.tobytes(),
            }], schema)

        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                few = batch.slice(start, 1000)
                for part, id_, found in zip(few.column(0).to_pylist(), few.column(1).to_pylist(), encode(few.column(2), tokenizer.value)):
                    if tokens and (size + len(found) > shard or part != at):
                        yield row()
                        ids, tokens, size, place = [], [], 0, place + 1
                    size, at = size + len(found), part
                    ids.append(id_)
                    tokens.append(found)
        if tokens:
            yield row()

    schema = pa.schema([
        ("part", pa.int32()), ("place", pa.int32()), ("ids", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64())), ("base", pa.int32()),
        ("rules", pa.binary()), ("lengths", pa.binary()), ("symbols", pa.binary()),
    ])
    rows.mapInArrow(pack, FILES).write.mode("errorifexists").parquet(path)


def read(spark: SparkSession, path: str) -> DataFrame:
    """``(id, start, tokens)`` from token files: ``start`` counts the ids of all documents before it.

    ``tokens`` holds the document's ids, its end id included, as little-endian unsigned 32-bit integers.
    """
    shards = spark.read.parquet(path)
    # Shards are summed up within their range of ids, and the ranges, of which there are only so many, one after another.
    totals = shards.select("part", "place", F.element_at("ends", -1).alias("total"))
    inside = F.sum("total").over(Window.partitionBy("part").orderBy("place")) - F.col("total")
    ranges = totals.groupBy("part").agg(F.sum("total").alias("whole"))
    ranges = ranges.select("part", (F.sum("whole").over(Window.orderBy("part")) - F.col("whole")).alias("before"))
    starts = totals.withColumn("inside", inside).join(ranges, "part").select("part", "place", (F.col("inside") + F.col("before")).alias("offset"))
    # Stored, so that the planner knows how small it is and leaves the shards where they are.
    starts = write_table(starts, new_output_dir(spark, "shard-starts"))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                rules = np.frombuffer(row["rules"], np.uint32).reshape(-1, 2)
                lengths, symbols = (np.frombuffer(row[k], np.uint32) for k in ("lengths", "symbols"))
                tokens = expand(row["base"], rules, lengths, symbols)
                starts = [0, *row["ends"][:-1]]
                yield pa.RecordBatch.from_arrays([
                    pa.array(row["ids"], pa.int64()),
                    pa.array([row["offset"] + s for s in starts], pa.int64()),
                    pa.array([tokens[a:b].tobytes() for a, b in zip(starts, row["ends"])], pa.binary()),
                ], ["id", "start", "tokens"])

    rows = shards.join(starts, ["part", "place"])
    return rows.mapInArrow(unpack, "id long, start long, tokens binary")
