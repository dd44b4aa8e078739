"""Groups of near-duplicate documents, found with HyperMinHash sketches.

Each text's distinct word shingles fall into buckets by hash.  A bucket keeps
the smallest hash as a 16-bit register: its number of leading zeros and the
mantissa bits behind them.  Bands of registers propose pairs, the share of
equal registers (less the expected chance collisions) estimates their
similarity, and the full shingle sets confirm it.

Groups of copies may be very large, so the pairs of a band's group are never
all listed.  Equal sets count as one document.  First every member is tried
against its group's smallest member.  Then only members that are still in
different components are compared, in blocks of bounded size, and only the
links that join components are kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adrsignal.llm.common import small_text_batches
from adrsignal.operators.components import connected_components
from adrsignal.session import staged

BUCKET_BITS = 9
BUCKETS = 2 ** BUCKET_BITS
BANDS, BAND_ROWS = 32, 4
MANTISSA_BITS = 10
# Two unrelated registers agree in their leading zeros once in three times, and then in the mantissa by chance.
COLLISION = 2.0 ** -MANTISSA_BITS / 3
# A pair is verified if its estimate lies at most so many standard errors below the limit.
# So far down, the estimate loses fewer pairs at a limit of 80 % than the bands do.
SLACK = 5.6
# Members of one band's group that are compared at once.
BLOCK = 512
# Bytes of a full set that weigh as much as one more member.
SET_BYTES = 16_384
CACHED_SETS = 256


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of a text's word shingles; A-Z count as a-z.

    Fewer words than ``size`` make one shingle, no words make none.
    """
    words = text.encode().lower().split() if text else []  # for bytes, both know ASCII only
    if not words:
        return np.zeros(0, np.uint64)
    hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(size, len(hashed))
    rolled = np.full(len(hashed) - size + 1, size, np.uint64)
    for place in range(size):
        rolled = mixed(rolled + hashed[place:place + len(rolled)])
    return np.unique(rolled)


MULTIPLIERS = mixed(np.arange(1, BUCKETS + 1, dtype=np.uint64)) | np.uint64(1)


def sketch(hashes: np.ndarray) -> np.ndarray:
    """The registers of a non-empty sorted set of hashes.

    A bucket without any hash takes the smallest of all hashes under a hash
    function of its own, so that small sets fill their sketches too.
    """
    bucket = (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
    first = np.append(True, bucket[1:] != bucket[:-1])
    smallest = np.zeros(BUCKETS, np.uint64)
    smallest[bucket[first]] = hashes[first] << np.uint64(BUCKET_BITS)
    empty = np.ones(BUCKETS, bool)
    empty[bucket[first]] = False
    if empty.any():
        smallest[empty] = (hashes[:, None] * MULTIPLIERS[empty]).min(axis=0)
    zeros = np.clip(63 - np.floor(np.log2(np.maximum(smallest, np.uint64(1)).astype(np.float64))), 0, 54).astype(np.uint64)
    mantissa = (smallest << (zeros + np.uint64(1))) >> np.uint64(64 - MANTISSA_BITS)
    return (zeros << np.uint64(MANTISSA_BITS) | mantissa).astype("<u2")


def band_keys(registers: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of registers, for one sketch or for rows of them."""
    packed = np.ascontiguousarray(registers[..., :BANDS * BAND_ROWS]).view("<u8")
    return mixed(packed + MULTIPLIERS[:BANDS]).view(np.int64)


def similar_share(limit: float) -> float:
    """Share of equal registers from which a pair is worth verifying."""
    least = limit - SLACK * (limit * (1 - limit) / BUCKETS) ** 0.5
    return COLLISION + (1 - COLLISION) * least


def sketch_texts(docs: DataFrame, size: int) -> DataFrame:
    """Per document: number of shingles, a key equal for equal sets, registers and band keys."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                found = shingles(text, size)
                if len(found):
                    registers = sketch(found)
                    rows.append((doc_id, len(found), xxhash.xxh3_128_digest(found.tobytes()),
                                 registers.tobytes(), band_keys(registers)))
                else:
                    rows.append((doc_id, 0, None, None, None))
            yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "set_key", "registers", "bands"])
    small_text_batches(docs.sparkSession)
    return docs.select("doc_id", "text").mapInPandas(
        run, "doc_id long, n_shingles long, set_key binary, registers binary, bands array<long>")


def likely_similar(pairs: DataFrame, sketches: DataFrame, limit: float) -> DataFrame:
    """The pairs (a, b) whose estimated similarity may reach the limit."""
    least = similar_share(limit)

    @F.pandas_udf("boolean")
    def near(left: pd.Series, right: pd.Series) -> pd.Series:
        if left.empty:
            return pd.Series([], dtype=bool)
        left, right = (np.frombuffer(b"".join(side), "<u2").reshape(-1, BUCKETS) for side in (left, right))
        return pd.Series((left == right).mean(axis=1) >= least)

    registers = sketches.select("doc_id", "registers")
    return (pairs.join(registers.toDF("a", "left_registers"), "a").join(registers.toDF("b", "right_registers"), "b")
            .where(near("left_registers", "right_registers")).select("a", "b"))


def similar(one: np.ndarray, other: np.ndarray, percent: int) -> bool:
    """Whether two sets share at least ``percent`` of their union."""
    common = np.intersect1d(one, other, assume_unique=True).size
    return 100 * common >= percent * (len(one) + len(other) - common)


def confirmed(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets share at least ``percent`` of their union."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[int, np.ndarray] = {}

        def shingles_of(doc_id: int, text: str) -> np.ndarray:
            if doc_id not in known:
                if len(known) >= CACHED_SETS:
                    known.clear()
                known[doc_id] = shingles(text, size)
            return known[doc_id]

        for batch in batches:
            linked = []
            for a, b, left, right in zip(batch["a"], batch["b"], batch["left_text"], batch["right_text"]):
                linked.append(similar(shingles_of(a, left), shingles_of(b, right), percent))
            yield batch.loc[linked, ["a", "b"]]
    texts = docs.select("doc_id", "text")
    return (pairs.join(texts.toDF("a", "left_text"), "a").join(texts.toDF("b", "right_text"), "b")
            .select("a", "b", "left_text", "right_text").mapInPandas(run, "a long, b long"))


def likely_partners(group: pd.DataFrame, percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """For members of one band's group, places of later members of other components that may be similar.

    A pair that shares several bands counts in the first one only.
    """
    component, block = group["component"].to_numpy(), group["block"].to_numpy()
    registers = np.frombuffer(b"".join(group["registers"]), "<u2").reshape(-1, BUCKETS)
    same_block = group["low"].iat[0] == group["high"].iat[0]
    keys, own_key, least = band_keys(registers), group["band"].iat[0], similar_share(percent / 100)
    for i in range(len(component) - 1):
        rest = slice(i + 1, None)
        other = (component[rest] != component[i]) & (same_block | (block[rest] != block[i]))
        at = i + 1 + np.flatnonzero(other)
        at = at[keys[i][(keys[at] == keys[i]).argmax(axis=1)] == own_key]
        yield i, at[(registers[at] == registers[i]).mean(axis=1) >= least]


def members_with_partners(group: pd.DataFrame, percent: int) -> pd.DataFrame:
    """(band, doc_id) of the members that may be similar to one of another component."""
    found = np.zeros(len(group), bool)
    for i, at in likely_partners(group, percent):
        found[at] = True
        found[i] |= len(at) > 0
    return group.loc[found, ["band", "doc_id"]]


def links_across_components(group: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links (a, b) between similar members, as many as it takes to join their components.

    Members whose components have been joined on the way are not compared any more.
    """
    ids, joined = group["doc_id"].to_numpy(), {}
    sets = [np.frombuffer(hashes, "<u8") for hashes in group["hashes"]]

    def root(component: int) -> int:
        while component in joined:
            component = joined[component]
        return component
    component, links = group["component"].tolist(), []
    for i, at in likely_partners(group, percent):
        for k in at:
            one, other = root(component[i]), root(component[k])
            if one != other and similar(sets[i], sets[k], percent):
                joined[max(one, other)] = min(one, other)
                links.append((ids[i], ids[k]))
    return pd.DataFrame(links, columns=["a", "b"], dtype=np.int64)


def in_blocks(members: DataFrame, compare, percent: int, schema: str) -> DataFrame:
    """Apply ``compare`` to every band's group of members.

    ``members`` has band, n (the group's size), doc_id, component, registers
    and what else is compared.  Groups larger than BLOCK are cut into blocks,
    and every two blocks of a group meet, so each task holds two blocks at most.
    """
    keys = ["band", "low", "high"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Groups arrive sorted; the last of a batch may go on in the next one."""
        rest = None
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            key = rows[keys].to_numpy()
            starts = np.flatnonzero(np.append(True, (key[1:] != key[:-1]).any(axis=1)))
            rest = rows.iloc[starts[-1]:]
            if len(starts) > 1:
                yield pd.concat([compare(rows.iloc[a:b], percent) for a, b in zip(starts, starts[1:])])
        if rest is not None:
            yield compare(rest, percent)

    blocks = F.ceil(F.col("n") / BLOCK)
    return (members.withColumn("block", F.pmod(F.xxhash64("doc_id"), blocks))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
            .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
            .drop("n", "other").repartition(*keys).sortWithinPartitions(*keys).mapInPandas(run, schema))


def hashed_sets(docs: DataFrame, size: int) -> DataFrame:
    """(doc_id, hashes): the full shingle set of each text."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "hashes": [shingles(text, size).tobytes() for text in batch["text"]]})
    return docs.select("doc_id", "text").mapInPandas(run, "doc_id long, hashes binary")


def remaining_links(members: DataFrame, sketches: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (a, b) between similar documents of different components, confirmed on full sets.

    Sketches first tell which members have a likely partner in their band's
    group.  Only these get their full sets and are compared in the same groups
    once more, so no list of likely pairs is ever written out.
    """
    registers = sketches.select("doc_id", "registers")
    likely = staged(in_blocks(members.select("band", "n", "doc_id", "component").join(registers, "doc_id"), members_with_partners, percent,
                              "band long, doc_id long").distinct(), "likely-members")
    sets = hashed_sets(docs.join(likely.select("doc_id").distinct(), "doc_id", "left_semi"), size)
    # Long texts weigh more, so that two blocks of full sets fit a task.
    weight = F.sum(1 + F.octet_length("hashes") / SET_BYTES).over(Window.partitionBy("band"))
    chosen = (likely.join(members.select("band", "doc_id", "component"), ["band", "doc_id"]).join(registers, "doc_id").join(sets, "doc_id")
              .withColumn("n", weight))
    return in_blocks(chosen, links_across_components, percent, "a long, b long").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) of every document.

    Documents are linked if their sets of ``size``-word shingles share at
    least ``percent`` of their union; a component is named by its smallest
    doc_id, which is the one kept.  Null, empty and blank texts have no
    shingles and stay alone.  Only doc_id and text are read.
    """
    limit = percent / 100
    docs = docs.select("doc_id", "text")
    sketches = staged(sketch_texts(docs, size), "sketches")
    sets = sketches.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("doc_id"))
    # One row per band of each distinct set; sets alone in a band's group have no partner there.
    bands = (sketches.join(sets.select("doc_id"), "doc_id", "left_semi")
             .select("doc_id", F.explode("bands").alias("band")))
    groups = (bands.groupBy("band").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1"))
    members = staged(bands.join(groups, "band"), "band-groups")

    pairs = members.where("doc_id != first").select(F.col("first").alias("a"), F.col("doc_id").alias("b")).distinct()
    links = staged(confirmed(likely_similar(pairs, sketches, limit), docs, size, percent), "links-first")
    components = connected_components(links)

    # In a group of two, the only pair has been tried already.
    placed = (members.where("n > 2").join(components.toDF("doc_id", "component"), "doc_id", "left")
              .withColumn("component", F.coalesce("component", "doc_id")))
    mixed_groups = placed.groupBy("band").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x != y")
    open_members = staged(placed.join(mixed_groups.select("band"), "band", "left_semi"), "open-members")
    more = remaining_links(open_members, sketches, docs, size, percent)
    components = connected_components(links.union(more))

    of_set = (sets.join(components.toDF("doc_id", "component"), "doc_id", "left")
              .select("set_key", F.coalesce("component", "doc_id").alias("component")))
    return (sketches.select("doc_id", "n_shingles", "set_key").join(of_set, "set_key", "left")
            .withColumn("component_id", F.coalesce("component", "doc_id"))
            .select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept")))


def keep_one_of_each(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The documents without near-duplicates of smaller doc_id, columns unchanged."""
    kept = near_duplicates(docs, size, percent).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi")
