"""Near-duplicate documents by a Hamming join on MinHash signatures.

A text becomes its set of word shingles, and the set a signature of 60 MinHash values
cut to a byte each. Signatures are split into 12 chunks of 5 bytes. If two signatures
differ in at most 23 bytes, some chunk differs in at most one, so both share a key made
of that chunk without one of its bytes. Keys for every chunk and every left-out byte
therefore find all pairs within that distance, which are confirmed on the full sets.
Most pairs further apart share a key too. They are confirmed up to a distance of 28: of
pairs at a similarity of exactly 0.8, less than one in a million is further apart or
shares no key, and fewer still at higher ones.

Only components are wanted, so groups of similar texts are not expanded into pairs:
equal sets count once, every member of a key's bucket is first compared with one hub,
and only members that are still in different components are compared further.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.llm.common import kept_for_tasks, stored, text_or_empty
from millwright.llm.components import connected_components

CHUNK, CHUNKS = 5, 12
LENGTH = CHUNK * CHUNKS
#: The largest distance at which some chunk still has at most one differing byte.
MAX_DISTANCE = 2 * CHUNKS - 1
MULTIPLIERS = np.random.default_rng(1).integers(0, 1 << 63, LENGTH, np.uint64) * np.uint64(2) + np.uint64(1)
PRIME = np.uint64(0x9E3779B97F4A7C15)
#: Distance up to which pairs that share a key are confirmed in the end.
FARTHEST = 28
#: Members of a bucket compared with one another in one go.
BLOCK = 1_000
#: Pairs up to which signatures are compared in one numpy operation.
SMALL_BUCKET = 10_000
#: Smallest shingle hashes kept of each set, to estimate similarities in a bucket.
LEAST = 256
CACHED_WORDS = 200_000
RESULTS = ("n_shingles", "component_id", "kept")


def shingle_set(text: str, width: int) -> np.ndarray:
    """Sorted 64-bit hashes of the text's distinct shingles of ``width`` words.

    Words are split at ASCII white space, with A-Z in lower case. A text of fewer
    words has one shingle, the whole sequence; one without words has none.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    known: dict[bytes, int] = kept_for_tasks("word hashes", dict)
    if len(known) > CACHED_WORDS:
        known.clear()
    for word in set(words).difference(known):
        known[word] = xxhash.xxh3_64_intdigest(word)
    hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    width = min(width, len(words))
    shingles = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        shingles = (shingles ^ hashes[i : i + len(shingles)]) * PRIME
        shingles ^= shingles >> np.uint64(29)
    return np.unique(shingles)


@lru_cache(maxsize=64)
def recent_set(text: str, width: int) -> np.ndarray:
    """``shingle_set``, remembered for a while: a hub comes up in many pairs."""
    return shingle_set(text, width)


def signature(shingles: np.ndarray) -> bytes:
    """One byte of each of 60 MinHash values."""
    least = np.full(LENGTH, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), 1024):
        np.minimum(least, (shingles[start : start + 1024, None] * MULTIPLIERS).min(axis=0), out=least)
    # The value's high bits are small in every large set; lower ones tell values apart.
    return (least >> np.uint64(16)).astype(np.uint8).tobytes()


def least_hashes(shingles: np.ndarray) -> bytes:
    """The set's LEAST smallest hashes, or all, by their upper halves."""
    return (shingles[:LEAST] >> np.uint64(32)).astype(np.uint32).tobytes()


def may_be_similar(a: np.ndarray, b: np.ndarray, similarity: float) -> bool:
    """Whether two sets may have the similarity, judged by their smallest hashes.

    Sets with up to LEAST hashes are judged whole; for larger ones the estimate
    may fall eight standard deviations short, which similar sets practically never do.
    """
    common = np.intersect1d(a, b)
    if len(a) < LEAST and len(b) < LEAST:
        return len(common) >= (similarity - 0.01) * (len(a) + len(b) - len(common))
    joint = np.union1d(a, b)[:LEAST]
    slack = 8 * np.sqrt(similarity * (1 - similarity) / LEAST)
    return (common <= joint[-1]).sum() >= (similarity - slack) * len(joint)


def first_shared_key(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The number of the first key that each two signatures share."""
    differ = (a != b).reshape(-1, CHUNKS, CHUNK)
    chunk = (differ.sum(axis=2) <= 1).argmax(axis=1)
    return CHUNK * chunk + differ[np.arange(len(chunk)), chunk].argmax(axis=1)


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """In how many bytes each signature of ``a`` differs from each of ``b``."""
    if len(a) * len(b) < SMALL_BUCKET:
        return (a[:, None] != b).sum(axis=2, dtype=np.uint8)
    return sum((a[:, i, None] != b[None, :, i]).astype(np.uint8) for i in range(LENGTH))


def compare_bucket(rows: dict[str, np.ndarray], similarity: float, nearest: bool) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of members in different components and within the distance, as places.

    With ``nearest`` each member gets its nearest partner only. Without, a pair
    that shares several keys comes up for the first one only, and pairs that the
    smallest hashes rule out are left out. Members of two blocks meet across the
    blocks, those of one block within it.
    """
    block, size = rows["block"], rows["n"]
    first = np.flatnonzero(block == block.min())
    second = np.flatnonzero(block == block.max())
    far = distances(rows["signature"][first], rows["signature"][second]).astype(np.int16)
    small = np.minimum(size[first][:, None], size[second])
    out = (rows["component"][first][:, None] == rows["component"][second]) | (far > (MAX_DISTANCE if nearest else FARTHEST))
    far[out | (small < similarity * np.maximum(size[first][:, None], size[second]))] = LENGTH + 1
    if nearest:
        left, right = np.arange(len(first)), far.argmin(axis=1)
        across = np.arange(len(second))
        left, right = np.append(left, far.argmin(axis=0)), np.append(right, across)
        good = far[left, right] <= LENGTH
        left, right = left[good], right[good]
    else:
        left, right = np.nonzero(far <= LENGTH)
        own = first_shared_key(rows["signature"][first[left]], rows["signature"][second[right]]) == rows["k"][0]
        left, right = left[own], right[own]
        least = [np.frombuffer(hashes, np.uint32) for hashes in rows["least"]]
        similar = [may_be_similar(least[a], least[b], similarity) for a, b in zip(first[left], second[right], strict=True)]
        left, right = left[similar], right[similar]
    return first[left], second[right]


def bucket_pairs(members: DataFrame, similarity: float, nearest: bool) -> DataFrame:
    """Distinct candidate pairs (a, b), a < b, of bucket members in different components.

    ``members``: key, k, rep, component, n, signature, least, bucket, main, others. ``main``
    is the bucket's largest component, and ``others`` counts the members outside it. A bucket
    of more than BLOCK members is dealt into blocks: those of the main component meet only the
    blocks of the others, so the work grows with the others and not with the square.
    """
    whole = F.col("bucket") <= BLOCK
    outer = F.when(whole, 1).otherwise(F.ceil(F.col("others") / BLOCK))
    inner = F.when(whole, 0).otherwise(F.ceil((F.col("bucket") - F.col("others")) / BLOCK))
    in_main = ~whole & (F.col("component") == F.col("main"))
    own = F.pmod(F.xxhash64("rep"), F.when(in_main, inner).otherwise(outer)) + F.when(in_main, outer).otherwise(0)
    last = F.when(in_main, outer).otherwise(outer + inner) - 1
    placed = members.withColumn("block", own.cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), last.cast("int"))))
    met = placed.select(
        "key", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block", "k", "rep", "component", "n", "signature", "least"
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left = None
        for batch in with_end(batches):
            table = batch if left is None else left if batch is None else pa.concat_batches([left, batch])
            if table is None:
                return
            groups = np.column_stack([table.column(c).to_numpy() for c in ("key", "i", "j")])
            begins = np.flatnonzero(np.append(True, (groups[1:] != groups[:-1]).any(axis=1)))
            # The last group may go on in the next batch.
            ends = np.append(begins[1:], len(groups)) if batch is None else begins[1:]
            rows = {c: table.column(c).to_numpy() for c in ("block", "k", "rep", "component", "n")}
            rows["signature"] = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint8).reshape(-1, LENGTH)
            rows["least"] = table.column("least").to_numpy(zero_copy_only=False)
            found = []
            for begin, end in zip(begins, ends, strict=False):
                group = {name: column[begin:end] for name, column in rows.items()}
                if (group["component"] != group["component"][0]).any():
                    a, b = compare_bucket(group, similarity, nearest)
                    found.append(np.column_stack([group["rep"][a], group["rep"][b]]))
            if found and len(pairs := np.concatenate(found)):
                pairs = np.unique(np.sort(pairs, axis=1), axis=0)
                yield pa.RecordBatch.from_pydict({"a": pairs[:, 0], "b": pairs[:, 1]})
            left = None if batch is None else table.slice(begins[-1])

    dealt = met.repartition("key", "i", "j").sortWithinPartitions("key", "i", "j")
    return dealt.mapInArrow(compare, "a long, b long").distinct()


def with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    """The batches that hold rows, then None."""
    yield from (b for b in batches if b.num_rows)
    yield None


def confirm(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets have the similarity asked for."""

    @F.arrow_udf("boolean")
    def similar(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for one, other in batches:
            out = []
            for a, b in zip(one, other, strict=True):
                a, b = recent_set(a.as_py(), width), recent_set(b.as_py(), width)
                common = len(np.intersect1d(a, b, assume_unique=True))
                out.append(100 * common >= percent * (len(a) + len(b) - common))
            yield pa.array(out, pa.bool_())

    a, b = (texts.select(F.col("row").alias(c), F.col("text").alias(f"text_{c}")) for c in "ab")
    return pairs.join(a, "a").join(b, "b").where(similar("text_a", "text_b")).select("a", "b")


def mark_near_copies(
    docs: DataFrame, width: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text", carry: bool = False
) -> DataFrame:
    """Group documents linked by shingle sets of ``percent`` similarity or more.

    Returns the id column (with ``carry`` every column of ``docs``; those named
    like a result are replaced) and

    - ``n_shingles``: the size of the document's set of ``width``-word shingles;
    - ``component_id``: the smallest id that links lead to, its own included;
    - ``kept``: whether this row is the one of its group that stays.

    Null and empty texts have no shingles and no links. Null ids come after all
    others. Of rows that repeat the smallest id of a group exactly one is kept.
    ``percent`` must be 80 or more: the signatures' distance is set for that.
    """
    columns = [c for c in docs.columns if c.lower() not in RESULTS] if carry else [id_column]
    texts = stored(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            docs[id_column].alias("id"),
            text_or_empty(docs[text_column]).alias("text"),
            F.struct(*(docs[f"`{c}`"] for c in columns if c != text_column)).alias("doc"),
        ),
        "numbered-documents",
    )

    @F.arrow_udf("struct<shingles: binary, n: long, signature: binary, least: binary>")
    def sketch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = []
            for text in batch:
                shingles = shingle_set(text.as_py(), width)
                whole = hashlib.md5(shingles.tobytes()).digest()
                rows.append({"shingles": whole, "n": len(shingles), "signature": signature(shingles), "least": least_hashes(shingles)})
            kinds = {"shingles": pa.binary(), "n": pa.int64(), "signature": pa.binary(), "least": pa.binary()}
            yield pa.array(rows, pa.struct(list(kinds.items())))

    sketches = stored(texts.select("row", "id", sketch("text").alias("s")).select("row", "id", "s.*"), "sketches")
    # One row stands for all documents with the same set.
    reps = stored(
        sketches.where("n > 0").groupBy("shingles").agg(F.min("row").alias("rep"), F.first("n").alias("n"), F.first("signature").alias("signature")),
        "distinct-sets",
    )
    least = sketches.select(F.col("row").alias("rep"), "least")
    components = link_sets(reps, least, texts.select("row", "text"), width, percent)

    component = F.coalesce("component", "rep", "row")
    own = sketches.join(reps.select("shingles", "rep"), "shingles", "left").join(
        components.withColumnRenamed("node", "rep"), "rep", "left"
    )
    # A text without shingles stands alone.
    placed = stored(own.select("row", "id", "n", component.alias("component")), "placed-documents")
    first = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "row")).alias("first")
    smallest = stored(placed.groupBy("component").agg(first), "smallest-ids")
    marked = placed.join(smallest, "component").select(
        "row",
        F.col("id").alias("own_id"),
        F.col("n").alias("n_shingles"),
        F.col("first.id").alias("component_id"),
        (F.col("row") == F.col("first.row")).alias("kept"),
    )
    if not carry:
        return marked.select(F.col("own_id").alias(id_column), *RESULTS)
    whole = texts.select("row", "doc", F.col("text").alias("own_text")).join(marked, "row")
    own_columns = [F.col("own_text").alias(c) if c == text_column else F.col("doc").getField(c).alias(c) for c in columns]
    return whole.select(*own_columns, *RESULTS)


def link_sets(reps: DataFrame, least: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """(node, component) of every set in ``reps`` that is linked to another one."""
    key = (
        f"transform(sequence(0, {LENGTH - 1}), k -> xxhash64(k, substring(signature, {CHUNK} * (k div {CHUNK}) + 1, k % {CHUNK}),"
        f" substring(signature, k + 2, {CHUNK - 1} - k % {CHUNK})))"
    )
    keyed = reps.select("rep", F.posexplode(F.expr(key)).alias("k", "key"))
    buckets = stored(
        keyed.groupBy("key").agg(F.min("rep").alias("hub"), F.count("*").alias("bucket")).where("bucket > 1"), "buckets"
    )
    members = stored(keyed.join(buckets, "key"), "bucket-members")

    sets = reps.select("rep", "n", "signature")
    hubs = sets.select(F.col("rep").alias("hub"), F.col("n").alias("hub_n"), F.col("signature").alias("hub_signature"))

    @F.arrow_udf("int")
    def distance(one: pa.Array, other: pa.Array) -> pa.Array:
        a, b = (np.frombuffer(b"".join(x.to_pylist()), np.uint8).reshape(-1, LENGTH) for x in (one, other))
        return pa.array((a != b).sum(axis=1), pa.int32())

    near = (
        members.where("rep != hub").select("rep", "hub").distinct().join(sets, "rep").join(hubs, "hub")
        .where(100 * F.least("n", "hub_n") >= percent * F.greatest("n", "hub_n"))
        .select("rep", "hub", distance("signature", "hub_signature").alias("distance"))
        .where(F.col("distance") <= MAX_DISTANCE)
    )
    pairs = near.groupBy("rep").agg(F.min_by("hub", "distance").alias("hub")).select(F.col("hub").alias("a"), F.col("rep").alias("b"))
    tested = stored(pairs, "hub-pairs")
    links = stored(confirm(tested, texts, width, percent), "links")
    components = connected_components(links)
    # The nearest partner of each member settles most; the second round leaves no pair out.
    for nearest in (True, False):
        labelled = members.join(components.withColumnRenamed("node", "rep"), "rep", "left").select(
            "key", "k", "rep", "bucket", F.coalesce("component", "rep").alias("component")
        )
        shares = labelled.groupBy("key", "component").agg(F.count("*").alias("members"))
        mixed = stored(
            shares.groupBy("key")
            .agg(F.max(F.struct("members", "component")).alias("largest"), F.sum("members").alias("all"))
            .where("largest.members < all")
            .select("key", F.col("largest.component").alias("main"), (F.col("all") - F.col("largest.members")).alias("others")),
            "mixed-buckets",
        )
        rest = labelled.join(mixed, "key").join(sets, "rep")
        rest = rest.withColumn("least", F.lit(b"")) if nearest else rest.join(least, "rep")
        fresh = stored(bucket_pairs(rest, percent / 100, nearest).join(tested, ["a", "b"], "left_anti"), "bucket-pairs")
        new = stored(confirm(fresh, texts, width, percent), "links")
        tested = tested.unionByName(fresh)
        if not new.isEmpty():
            links = links.unionByName(new)
            components = connected_components(links)
    return components
