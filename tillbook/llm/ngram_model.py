"""An interpolated modified Kneser-Ney trigram model of the whole corpus.

Neither the counts nor the texts ever meet in one place.  Every token is sent
once, with the two words before it, to the shard of the word before it.  That
shard counts triples, how many different words precede each pair, and what
follows each word.  Words and marks that would fill a good part of a shard have
their pairs spread over all shards.

What no shard can count alone is added up by key over all shards and told to
each shard that asked: how many different words precede a word, what follows a
spread word, and what follows a pair that ends in one.  The shards then read
the same tokens again, score them, and send one sum per text and shard.

Frequent words of a text sample travel as short numbers, other words as 48-bit
hashes.  The sample decides how and where tokens are sent, never a count.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.located import stored
from tillbook.llm.quality import held_out
from tillbook.llm.text import hash_words, mix, slices, text_column

HASHED_BYTES = 1 << 19  # at once, so that workers stay small
UNIT_BYTES = 4 << 20
TASK_BYTES = 32 << 20
SHARDS = 8  # of each task, which counts them one after the other
SAMPLE_BYTES = 32 << 20
COMMON_SHARE = 0.5  # of a shard
NUMBERS = 1 << 18
_U = np.uint64
_WORD = _U(0xFFFFFFFFFFFF0000)
_SLOT = _U(42)
NONE, FIRST, END = (_U(m) for m in (0x5A5A5A5A5A5A0000, 0x0123456789AB0000, 0xFEDCBA9876540000))
SUM_TYPES = (np.int64, np.int64, float, float)  # tokens, known tokens, base score, score
KINDS = WORDS, FOLLOWERS, CONTEXTS = range(3)
_ZSTD = pa.Codec("zstd", compression_level=1)


def joined(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Hashes of pairs."""
    return mix(x + mix(y))


def packed(values: np.ndarray) -> bytes:
    """Numbers as compressed bytes, the lowest byte of each first, then the next."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T
    return len(values).to_bytes(8, "little") + _ZSTD.compress(np.ascontiguousarray(planes), asbytes=True)


def unpacked(data: bytes, kind: type) -> np.ndarray:
    count, width = int.from_bytes(data[:8], "little"), np.dtype(kind).itemsize
    planes = np.frombuffer(_ZSTD.decompress(memoryview(data)[8:], count * width), np.uint8)
    return np.ascontiguousarray(planes.reshape(width, count).T).view(kind).reshape(-1)


def distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(place of one of each distinct hash, in ascending order, and the number of each hash among them).

    Sorting the upper bits together with the places is several times as fast as
    sorting places by hash; if these bits don't tell all hashes apart, that is done.
    """
    if not len(hashes):
        return np.zeros(0, np.int64), np.zeros(0, np.int32)
    bits = _U(len(hashes).bit_length())
    order = hashes >> bits << bits
    order |= np.arange(len(hashes), dtype=_U)
    order.sort()
    alike = (order[1:] ^ order[:-1]) >> bits == 0
    order &= (_U(1) << bits) - _U(1)
    order = order.view(np.int64)
    found = hashes[order]
    new = np.append(True, found[1:] != found[:-1])
    if (new[1:] & alike).any():
        return np.unique(hashes, return_index=True, return_inverse=True)[1:]
    number = np.empty(len(hashes), np.int32)
    number[order] = np.cumsum(new, dtype=np.int32) - 1
    return order[new], number


class Tokens(NamedTuple):
    """Tokens of one shard with the two words before each."""
    before: np.ndarray
    previous: np.ndarray
    word: np.ndarray
    spread: np.ndarray  # whether the previous word's pairs are spread
    training: np.ndarray
    text: np.ndarray  # number of the text among all texts of the shard's messages


class Vocabulary(NamedTuple):
    """Hashes of the words that have a number, by number; 0 stands for all others."""
    hashes: np.ndarray
    spread: int  # the last number of a word whose pairs are spread over all shards

    def slots(self) -> np.ndarray:
        slots = np.zeros(1 << (64 - int(_SLOT)), np.uint32)
        slots[self.hashes[1:] >> _SLOT] = np.arange(1, len(self.hashes))
        return slots


def vocabulary(texts: DataFrame, size: int, shards: int) -> Vocabulary:
    """Number the marks and the most frequent words of a bounded sample of texts that fill ``size`` bytes."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = text_column(batch.column("text"))
            words = [hash_words(column.slice(a, b - a), lower=True)[0] & _WORD for a, b in slices(column, HASHED_BYTES)]
            found, counts = np.unique(np.concatenate([*words, np.zeros(0, _U)]), return_counts=True)
            yield pa.record_batch({"word": found.view(np.int64), "n": counts})

    sample = texts.select("text").sample(min(1.0, SAMPLE_BYTES / max(size, 1)), seed=1)
    counted = sample.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    top = counted.orderBy(F.desc("n"), "word").limit(NUMBERS).toArrow()
    words, counts = top.column("word").to_numpy().view(_U), top.column("n").to_numpy()
    spread = 3 + np.count_nonzero(counts * shards >= COMMON_SHARE * counts.sum())
    hashes = np.concatenate(([FIRST, END, NONE], words))
    kept = np.sort(np.unique(hashes >> _SLOT, return_index=True)[1])
    return Vocabulary(np.append(_U(1), hashes[kept]), int(np.searchsorted(kept, spread)))


def _send(shards: int, sent):
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Deal the tokens of each unit of texts to the shards, in their order."""
        known, part, unit = sent.value, TaskContext.get().partitionId(), 0
        slots = known.slots()
        for batch in batches:
            texts = text_column(batch.column("text"))
            for a, b in slices(texts, UNIT_BYTES):
                words, sizes = read_tokens(texts.slice(a, b - a))
                text = np.repeat(np.arange(b - a), sizes)
                at = np.arange(len(text)) + 2 * (text + 1)
                numbers = slots[words >> _SLOT]
                numbers[known.hashes[numbers] != words] = 0
                previous, word = words[at - 1], words[at]
                place = mix(previous) % _U(shards)
                spread = np.flatnonzero((numbers[at - 1] > 0) & (numbers[at - 1] <= known.spread))
                place[spread] = joined(previous[spread], word[spread]) % _U(shards)
                order = np.argsort(place.astype(np.uint16 if shards <= 1 << 16 else np.int64), kind="stable")
                ends = np.cumsum(np.bincount(place.astype(np.int64), minlength=shards))
                training = batch.column("training").slice(a, b - a).to_numpy(zero_copy_only=False).astype(np.uint32)
                rows = []
                for shard, (start, end) in enumerate(zip([0, *ends], ends)):
                    if start < end:
                        own = order[start:end]
                        three = np.concatenate([at[own] - 2, at[own] - 1, at[own]])
                        short = numbers[three]
                        rows.append({
                            "shard": shard, "part": part, "unit": unit, "numbers": packed(short),
                            "others": packed(words[three[short == 0]]),
                            "sizes": packed(np.bincount(text[own], minlength=b - a).astype(np.uint32) * 2 + training),
                            "ids": None if rows else batch.column("doc_id").slice(a, b - a).to_pylist()})
                yield pa.RecordBatch.from_pylist(rows, schema=schema)
                unit += 1

    schema = pa.schema([("shard", pa.int32()), ("part", pa.int32()), ("unit", pa.int32()), ("numbers", pa.binary()),
                        ("others", pa.binary()), ("sizes", pa.binary()), ("ids", pa.list_(pa.int64()))])
    return send


def read_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(NONE, FIRST, the lower-cased words and END of each text, number of words and END per text)."""
    parts, sizes = [], []
    for a, b in slices(texts, HASHED_BYTES):
        words, offsets = hash_words(texts.slice(a, b - a), lower=True)
        marks = np.tile(np.array([NONE, FIRST, END]), b - a)
        parts.append(np.insert(words & _WORD, np.stack([offsets[:-1], offsets[:-1], offsets[1:]], axis=1).reshape(-1), marks))
        sizes.append(np.diff(offsets) + 1)
    return np.concatenate(parts), np.concatenate(sizes)


def read_shard(messages: list[tuple], known: Vocabulary) -> Tokens:
    sizes = [unpacked(m[4], np.uint32) for m in messages]
    ends = np.cumsum([(s >> 1).sum() for s in sizes])
    words, spread = np.empty((3, ends[-1]), _U), np.empty(ends[-1], bool)
    for message, start, end in zip(messages, [0, *ends], ends):
        numbers = unpacked(message[2], np.uint32)
        own = known.hashes[numbers]
        own[numbers == 0] = unpacked(message[3], _U)
        words[:, start:end] = own.reshape(3, -1)
        previous = numbers.reshape(3, -1)[1]
        spread[start:end] = (previous > 0) & (previous <= known.spread)
    sizes = np.concatenate(sizes)
    return Tokens(*words, spread, np.repeat((sizes & 1).astype(bool), sizes >> 1),
                  np.repeat(np.arange(len(sizes), dtype=np.int32), sizes >> 1))


def totals(owner: np.ndarray, counts: np.ndarray, owners: int) -> np.ndarray:
    """Per owner: its total count, and how many of its entries count once, twice and more."""
    return np.stack([np.bincount(owner, weights=w, minlength=owners) for w in (
        counts, counts == 1, counts == 2, counts > 2)], axis=1).astype(np.int64)


def frequencies(counts: np.ndarray) -> np.ndarray:
    """How many counts are 1, 2, 3 and 4."""
    return np.bincount(np.minimum(counts, 5), minlength=6)[1:5]


class Counts(NamedTuple):
    """Counts of one shard's distinct triples and pairs in training texts, and totals by kind of key."""
    triple_at: np.ndarray  # per token
    times: np.ndarray  # per triple
    start: np.ndarray  # per triple: whether its last word is the first of a text
    pair_at: np.ndarray  # per triple
    pairs: np.ndarray  # per pair: different words before it, or occurrences at the start of a text
    keys: list[np.ndarray]  # per kind: hashes in ascending order
    key_at: list[np.ndarray]  # number of the key of each pair (words and followers) or triple (contexts)
    sums: list[np.ndarray]  # per kind and key: what this shard counts
    shared: list[np.ndarray]  # per kind: numbers of the keys that other shards count too


def count_shard(tokens: Tokens, own_contexts: bool = True) -> Counts:
    """Count a shard; without ``own_contexts`` only those contexts that other shards count too."""
    contexts = joined(tokens.before, tokens.previous)
    one, triple_at = distinct(joined(contexts, tokens.word))
    times = np.bincount(triple_at, weights=tokens.training, minlength=len(one)).astype(np.int64)
    contexts, previous, word, spread = contexts[one], tokens.previous[one], tokens.word[one], tokens.spread[one]
    start = previous == FIRST
    pair, pair_at = distinct(joined(previous, word))
    pairs = np.bincount(pair_at, weights=np.where(start, times, times > 0), minlength=len(pair)).astype(np.int64)
    inner = slice(None) if own_contexts else np.flatnonzero(spread & ~start)
    first, context_at = distinct(contexts[inner])
    leader, leader_at = distinct(previous[pair])
    last, word_at = distinct(word[pair])
    words = np.zeros((len(last), 4), np.int64)
    words[:, 0] = np.bincount(word_at[pair_at], weights=times, minlength=len(last))
    words[:, 1] = np.bincount(word_at, weights=pairs > 0, minlength=len(last))
    return Counts(
        triple_at, times, start, pair_at, pairs, [word[pair][last], previous[pair][leader], contexts[inner][first]],
        [word_at, leader_at, context_at],
        [words, totals(leader_at, pairs, len(leader)), totals(context_at, times[inner], len(first))],
        [np.arange(len(last)), np.flatnonzero(spread[pair][leader]), np.flatnonzero((spread & ~start)[inner][first])])


def _ask(shards: int, sent):
    def ask(messages: Iterator[tuple[int, tuple]]) -> Iterator[tuple[int, tuple]]:
        """Send what a shard counts of shared keys to their owners, each of which has a range of hashes."""
        limits = np.arange(1, shards, dtype=_U) * _U((1 << 64) // shards)
        for shard, own in _by_key(messages).items():
            counts = count_shard(read_shard(own, sent.value), own_contexts=False)
            sizes = np.append(frequencies(counts.times[~counts.start]), frequencies(counts.pairs))
            keys = [k[s] for k, s in zip(counts.keys, counts.shared)]
            sums = [v[s] for v, s in zip(counts.sums, counts.shared)]
            cuts = [[0, *np.searchsorted(k, limits), len(k)] for k in keys]
            for owner in range(shards):
                a, b = zip(*((c[owner], c[owner + 1]) for c in cuts))
                if any(x < y for x, y in zip(a, b)) or owner == shard:
                    yield owner, (shard, sizes if owner == shard else None, [
                        (packed(np.diff(k[x:y], prepend=_U(0))), packed(v[x:y].T.reshape(-1)))
                        for k, v, x, y in zip(keys, sums, a, b)])
    return ask


def add_up(messages: Iterable[tuple]) -> Iterator[tuple[list[int], np.ndarray, np.ndarray]]:
    """For each kind: (numbers of keys asked by each message, number of each key asked, totals of the distinct keys)."""
    for kind in KINDS:
        keys = [np.cumsum(unpacked(m[2][kind][0], _U), dtype=_U) for m in messages]
        sums = np.concatenate([unpacked(m[2][kind][1], np.int64).reshape(4, -1) for m in messages], axis=1)
        one, at = distinct(np.concatenate(keys))
        yield [len(k) for k in keys], at, np.stack(
            [np.bincount(at, weights=s, minlength=len(one)) for s in sums], axis=1).astype(np.int64)


def _by_key(messages: Iterable[tuple]) -> dict:
    keys: dict = {}
    for key, message in messages:
        keys.setdefault(key, []).append(message)
    return keys


def corpus_sizes(messages: Iterator[tuple[int, tuple]]) -> Iterator[np.ndarray]:
    """Numbers of triples, pairs and words that count 1 to 4; tokens, words, pairs and words after three words or more."""
    for own in _by_key(messages).values():
        words = next(add_up(own))[2]
        kinds = words[:, 1]
        yield np.concatenate([sum((m[1] for m in own if m[1] is not None), np.zeros(8, np.int64)), frequencies(kinds), [
            words[:, 0].sum(), (kinds > 0).sum(), kinds.sum(), (kinds > 2).sum()]])


def answer(messages: Iterator[tuple[int, tuple]]) -> Iterator[tuple[int, tuple]]:
    """Tell each shard the totals of the keys it asked for, in its order."""
    for owner, own in _by_key(messages).items():
        told: list[list[bytes]] = [[] for _ in own]
        for lengths, at, sums in add_up(own):
            for data, part in zip(told, np.split(at, np.cumsum(lengths)[:-1])):
                data.append(packed(sums[part].T.reshape(-1)))
        for message, data in zip(own, told):
            yield message[0], ("told", owner, data)


def discounts(sizes: np.ndarray) -> np.ndarray:
    """Discounts of counts 0, 1, 2 and more from how many counts are 1, 2, 3 and 4."""
    n1, n2, n3, n4 = (max(float(n), 1e-9) for n in sizes[:4])
    y = n1 / (n1 + 2 * n2)
    ratios = (1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3)
    return np.array([0.0, *(float(np.clip(d, 0.1, k - 0.1)) for k, d in enumerate(ratios, 1))])


def interpolate(counts: np.ndarray, sums: np.ndarray, key: np.ndarray, discount: np.ndarray, lower: np.ndarray
                ) -> np.ndarray:
    """Discounted shares of ``counts`` in their keys' totals, and the spare share spread as ``lower`` tells."""
    total = np.maximum(sums[:, 0], 1)
    spare = np.where(sums[:, 0] > 0, sums[:, 1:] @ discount[1:] / total, 1.0)
    return np.maximum(counts - discount[np.minimum(counts, 3)], 0) / total[key] + spare[key] * lower


def triple_scores(counts: Counts, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(log10 probability of each distinct triple's last word after the others, count of that word)."""
    triple_discounts, pair_discounts, word_discounts = (discounts(sizes[i:i + 4]) for i in (0, 4, 8))
    _, words, places, many = sizes[12:]
    kinds = counts.sums[WORDS][:, 1]
    rest = word_discounts[1:] @ [sizes[8], sizes[9], many] / places if places else 1.0
    word = np.maximum(kinds - word_discounts[np.minimum(kinds, 3)], 0) / max(places, 1) + rest / (words + 1)
    pair = interpolate(counts.pairs, counts.sums[FOLLOWERS], counts.key_at[FOLLOWERS], pair_discounts,
                       word[counts.key_at[WORDS]])
    triple, inner = pair[counts.pair_at], ~counts.start
    triple[inner] = interpolate(counts.times[inner], counts.sums[CONTEXTS], counts.key_at[CONTEXTS][inner],
                                triple_discounts, triple[inner])
    return np.log10(triple), counts.sums[WORDS][counts.key_at[WORDS][counts.pair_at], 0]


def _score(sent, sizes: np.ndarray):
    def score(messages: Iterator[tuple[int, tuple]]) -> Iterator[tuple[tuple[int, int], tuple]]:
        """Sum the scores of a task's tokens by text."""
        by_shard: dict[int, tuple[list[tuple], list[tuple]]] = {}
        for shard, message in messages:
            by_shard.setdefault(shard, ([], []))[message[0] == "told"].append(message)
        texts, sums = {}, {}
        for _, (own, told) in sorted(by_shard.items()):
            tokens = read_shard(own, sent.value)
            counts = count_shard(tokens)
            told.sort(key=lambda m: m[1])
            for kind in KINDS:
                counts.sums[kind][counts.shared[kind]] = np.concatenate(
                    [unpacked(m[2][kind], np.int64).reshape(4, -1) for m in told], axis=1).T
            logs, times = triple_scores(counts, sizes)
            base = np.log10((times + 0.1) / (sizes[12] + 0.1 * (sizes[13] + 1)))
            ends = np.cumsum([int.from_bytes(m[4][:8], "little") for m in own])
            columns = [np.split(np.bincount(tokens.text, weights=v, minlength=ends[-1]), ends[:-1]) for v in (
                None, (times > 0)[counts.triple_at], base[counts.triple_at], logs[counts.triple_at])]
            for message, *values in zip(own, *columns):
                if message[5] is not None:
                    texts[message[:2]] = message[5], unpacked(message[4], np.uint32) & 1
                sums[message[:2]] = [a + b for a, b in zip(sums.get(message[:2], [0] * 4), values)]
        for unit, values in sums.items():
            yield unit, (min(by_shard), texts.get(unit), [
                packed(v.astype(kind)) for v, kind in zip(values, SUM_TYPES)])
    return score


def _collect(tokens: int):
    def collect(messages: Iterator[tuple[tuple[int, int], tuple]]) -> Iterator[tuple]:
        """Add up the sums of each text."""
        for own in _by_key(messages).values():
            own.sort(key=lambda m: m[0])
            ids, training = next(m[1] for m in own if m[1] is not None)
            columns = [sum(unpacked(m[2][i], kind) for m in own).tolist() for i, kind in enumerate(SUM_TYPES)]
            for doc_id, known, n, n_known, base, score in zip(ids, training.tolist(), *columns):
                yield doc_id, not known, n, n_known, tokens, base, score
    return collect


def score_documents(docs: DataFrame, training) -> DataFrame:
    """Score every whole text with a model of the rows where the column ``training`` holds.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score (a
    smoothed word-frequency model) and score (the trigram model), both as log10
    probabilities.  Tokens are the words between ASCII white space with A-Z
    lower-cased, and one end per text; a null text counts as empty.
    """
    spark = docs.sparkSession
    rows = stored(docs.select("doc_id", "text"))
    size = rows.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1)).first()[0] or 0
    tasks = max(4, -(-size // TASK_BYTES))
    shards = SHARDS * tasks
    sent = spark.sparkContext.broadcast(vocabulary(rows, size, shards))
    dealt = rows.select(F.col("doc_id").cast("long").alias("doc_id"), "text", training.alias("training")).mapInArrow(
        _send(shards, sent), "shard int, part int, unit int, numbers binary, others binary, sizes binary, ids array<long>")
    tokens = dealt.rdd.map(lambda r: (r[0], tuple(r[1:]))).partitionBy(tasks)
    asked = tokens.mapPartitions(_ask(shards, sent)).partitionBy(tasks)
    sizes = asked.mapPartitions(corpus_sizes).fold(np.zeros(16, np.int64), np.add)
    told = asked.mapPartitions(answer).partitionBy(tasks)
    sums = tokens.union(told).partitionBy(tasks).mapPartitions(_score(sent, sizes)).partitionBy(tasks)
    return spark.createDataFrame(
        sums.mapPartitions(_collect(int(sizes[12]))), "doc_id long, held_out boolean, n_tokens long, n_known long, "
        "train_tokens long, base_score double, score double", verifySchema=False)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all stored documents with a model that never saw the held-out tenth."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return score_documents(docs, ~held_out(F.col("doc_id"), 10, 0))
