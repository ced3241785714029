"""Finding near copies of documents by order min-hashing.

A sketch takes the few least of a text's shingles (runs of five words, labelled
by occurrence) under a random order and keeps them in the order of the text, so
texts share it only if they share these passages in the same order.  Texts that
share one of ``SKETCHES`` sketches form a group, and each is compared with the
group's centre: the member that shares its sketches with the most texts.  In a
family of edited copies that is the text closest to their common original, so
most of the family links to it at once.  The comparisons grow with the members
of a group, not with its pairs.  Links between texts of sufficient similarity
are joined into classes.

That can leave similar texts apart where many texts share a long form or
licence.  So the texts of groups that still hold several classes are found by
their rarest shingles, too: texts that are similar enough share one of the
rarest fifth and one more.  Each text is compared with the next few that share
one with it and have another class, in the orders of some sketches.  That is
repeated with other orders and the classes found so far until few more links turn up,
which joins large families of texts into one class without all their pairs.
Then all pairs that share a rare shingle and still have different classes are
compared, so no link between these texts is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.hashing import mixed, plain, window_hashes, word_hashes
from tessera.session import new_output_dir, write_table

SHINGLE = 5
SIMILARITY = 0.8
SKETCHES = 20
SKETCH_SHINGLES = 3
#: Texts that a text is compared with at a time, of those that share a rare shingle with it.
NEXT = 16
#: Orders in which these texts are taken at a time.
ORDERS = 5
#: Links found at a time, as a share of the texts compared, below which all pairs that are left are compared at once.
FEW_LINKS = 0.01
#: Ranks of shingles that are held at once, unless one text has more.
RANKS = 1 << 17
#: An odd factor for each sketch, which puts the shingles in another order.
SEEDS = mixed(np.arange(1, SKETCHES + 1, dtype=np.uint64)) | np.uint64(1)


def shingles(text: str | None) -> np.ndarray:
    """The hashes of all runs of five words; of the whole text if it is shorter."""
    words = word_hashes(plain(text))
    return window_hashes(words, max(1, min(SHINGLE, len(words))))


def _least_places(values: np.ndarray, seeds: np.ndarray, least: int) -> np.ndarray:
    """For each seed, the places of the ``least`` values that come first in its order."""
    ranks = values * seeds[:, None]
    ranks ^= ranks >> np.uint64(29)
    # About 16 ranks of each seed are below this limit; only these need sorting, unless a seed has too few.
    seed, place = np.nonzero(ranks < np.uint64(min(1.0, 16 / len(values)) * (2**64 - 2048)))
    counts = np.bincount(seed, minlength=len(seeds))
    if counts.min() < least:
        return np.argpartition(ranks, least - 1, axis=1)[:, :least]
    place = place[np.lexsort((ranks[seed, place], seed))]
    return place[(np.cumsum(counts) - counts)[:, None] + np.arange(least)]


def by_occurrence(found: np.ndarray) -> np.ndarray:
    """Other hashes of the shingles ``found``, which also differ where one occurs again."""
    order = np.argsort(found, kind="stable")
    ordered = found[order]
    first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    occurrence = np.empty(len(found), np.uint64)
    occurrence[order] = np.arange(len(found)) - np.repeat(first, np.diff(np.append(first, len(found))))
    return mixed(found + occurrence * np.uint64(0x9E3779B97F4A7C15))


def sketches(found: np.ndarray) -> np.ndarray:
    """``SKETCHES`` hashes of the shingles ``found``, each of the least few in the order of the text."""
    labelled = by_occurrence(found)
    least = min(SKETCH_SHINGLES, len(found))
    scrambled = labelled ^ (labelled >> np.uint64(32))
    at_once = max(1, RANKS // len(found))
    picked = np.concatenate([_least_places(scrambled, SEEDS[k : k + at_once], least) for k in range(0, SKETCHES, at_once)])
    out = SEEDS
    for values in labelled[np.sort(picked, axis=1)].T:
        out = mixed(out ^ values)
    return out.view(np.int64)


def word_form(words: np.ndarray) -> bytes:
    """The words of a text for alignment, two bytes each: a quarter of its length in characters, or less."""
    return words.astype("<u2").tobytes()


def form_shingles(form: bytes) -> np.ndarray:
    """Hashes of the shingles of a text by its ``word_form``."""
    words = np.frombuffer(form, "<u2").astype(np.uint64) + np.uint64(1)
    return window_hashes(words, max(1, min(SHINGLE, len(words))))


def _same(a: np.ndarray, b: np.ndarray) -> int:
    """How many values both begin with."""
    n = min(len(a), len(b))
    differ = a[:n] != b[:n]
    return int(differ.argmax()) if differ.any() else n


def aligned_similarity(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """Shingles that the best alignment of both texts matches, as a share of all; 0 if that is below ``least``.

    Only shingles that both texts have can match, and what both begin and end
    with does.  Texts that are similar enough lack few shingles of each other,
    so the other matches lie in a band around the diagonal.  The band's rows are
    kept as the bits of one number: a cleared bit is a place where the alignment
    gains a match.
    """
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    total = len(a) + len(b)
    if min(len(a), len(b)) < least * max(len(a), len(b)):
        return 0.0
    gained = _same(a, b)
    a, b = a[gained:], b[gained:]
    if tail := _same(a[::-1], b[::-1]):
        gained, a, b = gained + tail, a[:-tail], b[:-tail]
    a, b = a.tolist(), b.tolist()
    of_a, of_b = set(a), set(b)
    a, b = [x for x in a if x in of_b], [x for x in b if x in of_a]
    most = gained + min(len(a), len(b))
    if most < least * (total - most):
        return 0.0
    gained += len(a) if a == b else _banded_matches(a, b, int((1 - least) / least * total) + 1)
    similarity = gained / (total - gained)
    return similarity if similarity >= least else 0.0


def _banded_matches(a: list[int], b: list[int], reach: int) -> int:
    """The length of the longest common subsequence whose places differ by ``reach`` at most."""
    places: dict[int, list[int]] = {}
    for j, value in enumerate(b):
        places.setdefault(value, []).append(j)
    gained, low, width = 0, 0, min(reach + 1, len(b))
    row = (1 << width) - 1
    for i, value in enumerate(a):
        if i > reach and width:
            gained += not row & 1
            row, low, width = row >> 1, low + 1, width - 1
        if i and low + width < min(i + reach + 1, len(b)):
            row, width = row | (1 << width), width + 1
        matches = 0
        for j in places.get(value, ()):
            if low <= j < low + width:
                matches |= 1 << (j - low)
        if matches:
            hit = row & matches
            row = ((row + hit) | (row - hit)) & ((1 << width) - 1)
    return gained + width - row.bit_count()


def components(links: DataFrame) -> DataFrame:
    """The connected classes of ``links`` (``a``, ``b``), a written table: each ``node`` with the least node of its class.

    In a step every node takes the least label around it and then that label's
    own label, so long chains shorten fast.  Two steps at a time are written to
    the shared folder, until both ends of every link have the same label.
    """
    both = links.select("a", "b").union(links.select("b", "a")).distinct()

    def step(labels: DataFrame) -> DataFrame:
        around = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("label").alias("near"))
        nearer = labels.join(around, "node").select("node", F.least("label", "near").alias("via"))
        far = labels.select(F.col("node").alias("via"), F.col("label").alias("far"))
        return nearer.join(far, "via").select("node", F.least("via", "far").alias("label"))

    labels = both.groupBy(F.col("a").alias("node")).agg(F.least(F.col("a"), F.min("b")).alias("label"))
    while True:
        old = labels.withColumnRenamed("label", "old")
        following = write_table(step(step(labels)).join(old, "node"), new_output_dir(links.sparkSession, "labels"))
        labels = following.select("node", "label")
        if following.where("label < old").isEmpty():
            return labels
        of = lambda x: labels.select(F.col("node").alias(x), F.col("label").alias(f"of_{x}"))
        if links.join(of("a"), "a").join(of("b"), "b").where("of_a <> of_b").isEmpty():
            return labels


def join_classes(classes: DataFrame, links: DataFrame) -> DataFrame:
    """``classes`` after some more ``links``: only classes that these connect are labelled anew."""
    label = lambda x: classes.select(F.col("node").alias(x), F.col("label").alias(f"of_{x}")).hint("merge")
    between = links.join(label("a"), "a", "left").join(label("b"), "b", "left").select(F.coalesce("of_a", "a").alias("a"), F.coalesce("of_b", "b").alias("b"))
    between = write_table(between.where("a <> b"), new_output_dir(links.sparkSession, "links"))
    newer = components(between).select(F.col("node").alias("old"), F.col("label").alias("new"))
    moved = classes.join(newer, classes["label"] == newer["old"], "left").select("node", F.coalesce("new", "label").alias("label"))
    added = newer.join(classes, newer["old"] == classes["node"], "left_anti").select("old", "new")
    return write_table(moved.union(added), new_output_dir(links.sparkSession, "classes"))


def _sketch_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(0, len(batch), 500):
            part = batch.slice(k, 500)
            texts = [word_hashes(plain(text.as_py())) for text in part["text"]]
            rows = [i for i, x in enumerate(texts) if len(x)]
            found = [window_hashes(texts[i], min(SHINGLE, len(texts[i]))) for i in rows]
            # The whole text, as two numbers: equal texts are one from here on.
            whole = np.array([[window_hashes(x, len(x))[0], mixed(x).sum()] for x in found], np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays([
                part["doc_id"].take(pa.array(rows, pa.int64())), pa.array(whole[:, 0]), pa.array(whole[:, 1]),
                pa.array([sketches(x) for x in found], pa.list_(pa.int64())),
                pa.array([word_form(texts[i]) for i in rows], pa.binary())], ["doc_id", "text_1", "text_2", "keys", "form"])


def _keep_similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        forms = zip(batch["form_a"], batch["form_b"])
        similar = [aligned_similarity(form_shingles(x.as_py()), form_shingles(y.as_py())) > 0 for x, y in forms]
        yield batch.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))


def _form_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(0, len(batch), 500):
            part = batch.slice(k, 500)
            found = [by_occurrence(form_shingles(form.as_py())).view(np.int64) for form in part["form"]]
            rows = pa.array(np.repeat(np.arange(len(found)), list(map(len, found))))
            yield pa.RecordBatch.from_arrays([*(part[c].take(rows) for c in ("id", "label", "size")), pa.array(np.concatenate(found))], ["id", "label", "size", "token"])


def rare_shingles(texts: DataFrame) -> DataFrame:
    """The shingles by which texts of different labels can be found to be similar enough.

    ``texts`` has ``id``, ``label``, ``size``, ``keys`` and ``form``.  Each
    text's shingles are ordered from rare to common; ``left`` counts those from
    one on.  Similar texts share one that leaves room for enough shared ones
    behind it.  Shingles of one label only find nothing.
    """
    spark = texts.sparkSession
    tokens = write_table(texts.mapInArrow(_form_tokens, "id long, label long, size long, token long"), new_output_dir(spark, "form_tokens"))
    shared = tokens.groupBy("token").agg(F.count("*").alias("n"), F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
    ordered = F.array_sort(F.collect_list(F.struct("n", "token"))).alias("shared")
    by_text = tokens.join(shared.select("token", "n").hint("merge"), "token").groupBy("id", "size").agg(ordered)
    placed = by_text.select("id", "size", F.size("shared").alias("n_shared"), F.posexplode("shared").alias("at", "of"))
    placed = placed.select("id", "size", F.col("of.token").alias("token"), (F.col("n_shared") - F.col("at")).alias("left"))
    # Rounded so that a text which is just similar enough is never left out.
    return write_table(placed.where(F.col("left") >= SIMILARITY * F.col("size") - 1e-6), new_output_dir(spark, "rare_shingles"))


def _can_be_similar(a: Callable[[str], Column], b: Callable[[str], Column]) -> Column:
    """Whether two texts of different labels have enough shingles from a shared one on."""
    room = F.least(a("left"), b("left")) >= SIMILARITY / (1 + SIMILARITY) * (a("size") + b("size")) - 1e-6
    return (a("label") != b("label")) & room


def neighbours(placed: DataFrame, labels: DataFrame, again: int) -> DataFrame:
    """Pairs ``a``, ``b`` of texts that share a rare shingle and have different labels.

    The texts of a shingle are ordered by each of ``ORDERS`` sketches, which
    put similar ones side by side, and each is paired with the next ``NEXT``.
    Every round has orders of its own.
    """
    turns = F.array(*[F.xxhash64(F.col("keys")[(again * ORDERS + k) % SKETCHES], F.lit(again)) for k in range(ORDERS)])
    text = F.struct("id", "label", "size", "left")
    placed = placed.join(labels.select("id", "label", turns.alias("turns")).hint("merge"), "id")
    orders = [Window.partitionBy("token").orderBy(F.col("turns")[k], "id").rowsBetween(1, NEXT) for k in range(ORDERS)]
    others = F.flatten(F.array(*[F.collect_list(text).over(order) for order in orders]))

    near = F.array_distinct(F.filter("others", lambda o: _can_be_similar(F.col, lambda c: o[c]))["id"])
    pairs = placed.select("id", "label", "size", "left", others.alias("others")).select("id", F.explode(near).alias("other"))
    return pairs.select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct()


def pairs_apart(placed: DataFrame, labels: DataFrame) -> DataFrame:
    """All pairs ``a``, ``b`` of texts that share a rare shingle, have different labels and can be similar.

    One text of each pair lies outside the shingle's largest class, so the
    texts of a large class are not paired with each other.
    """
    placed = placed.join(labels.select("id", "label").hint("merge"), "id")
    sizes = placed.groupBy("token", "label").agg(F.count("*").alias("n"))
    largest = sizes.groupBy("token").agg(F.max(F.struct("n", "label")).alias("of"), F.count("*").alias("classes"))
    largest = largest.where("classes > 1").select("token", F.col("of.label").alias("largest"))
    members = placed.join(largest.hint("merge"), "token")
    x, y = members.where("label <> largest").alias("x"), members.alias("y")
    once = (F.col("y.label") == F.col("y.largest")) | (F.col("x.id") < F.col("y.id"))
    similar = _can_be_similar(lambda c: F.col(f"x.{c}"), lambda c: F.col(f"y.{c}"))
    pairs = x.join(y.hint("merge"), (F.col("x.token") == F.col("y.token")) & once & similar)
    return pairs.select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct()


def near_copies(docs: DataFrame) -> DataFrame:
    """One row per input row: ``doc_id`` and ``class_id``, the least id among its copies and near copies.

    Texts are compared in lower case and without ASCII punctuation.  Equal
    texts always share a class.  Null and empty texts have no copies, and are
    their own class; so are documents without an id, whose class is null.
    """
    spark = docs.sparkSession
    store = lambda df, name: write_table(df, new_output_dir(spark, name))
    docs = docs.select("doc_id", "text")
    sketched = docs.where("doc_id IS NOT NULL").mapInArrow(_sketch_texts, "doc_id long, text_1 long, text_2 long, keys array<long>, form binary")
    sketched = store(sketched, "sketches")
    size = F.greatest(F.octet_length("form") / 2 - (SHINGLE - 1), F.lit(1)).cast("long").alias("size")
    texts = store(sketched.groupBy("text_1", "text_2").agg(F.min(F.struct("doc_id", "keys", size)).alias("text")).select("text_1", "text_2", "text.*"), "distinct_texts")

    # Lists of documents grow with the input, so they are dealt out by key at every size and never sent out whole.
    members = texts.select(F.col("doc_id").alias("id"), F.explode("keys").alias("key"), "size")
    groups = members.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    members = store(members.join(groups.hint("merge"), "key"), "members")
    known = members.groupBy("id").agg(F.sum("n").alias("known"))
    forms = store(sketched.select(F.col("doc_id").alias("id"), "form").join(known.select("id").hint("merge"), "id").dropDuplicates(["id"]), "forms")
    form = lambda x: forms.select(F.col("id").alias(x), F.col("form").alias(f"form_{x}")).hint("merge")
    similar = lambda pairs: store(pairs.join(form("a"), "a").join(form("b"), "b").mapInArrow(_keep_similar, "a long, b long"), "links")

    centre = F.min(F.struct((-F.col("known")).alias("turn"), F.col("id").alias("centre"), F.col("size").alias("length"))).alias("of")
    centres = members.join(known.hint("merge"), "id").groupBy("key").agg(centre).select("key", "of.centre", "of.length")
    # Texts whose numbers of shingles differ too much cannot be similar.
    close = F.least("size", "length") >= SIMILARITY * F.greatest("size", "length")
    pairs = members.join(centres.hint("merge"), "key").where("id <> centre").where(close)
    compared = store(pairs.select(F.least("id", "centre").alias("a"), F.greatest("id", "centre").alias("b")).distinct(), "pairs")
    classes = components(similar(compared))

    labels = classes.select(F.col("node").alias("id"), "label").hint("merge")
    members = members.select("id", "key", "size").join(labels, "id", "left").select("id", "key", "size", F.coalesce("label", "id").alias("label"))
    apart = members.groupBy("key").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high").select("key")
    apart = members.join(apart.hint("merge"), "key").select("id", "label", "size").distinct()
    apart = store(apart.join(texts.select(F.col("doc_id").alias("id"), "keys").hint("merge"), "id"), "apart")
    placed = rare_shingles(apart.join(forms.hint("merge"), "id"))
    def compare(pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
        new = store(pairs.join(compared.hint("merge"), ["a", "b"], "left_anti"), "pairs")
        return compared.union(new), similar(new)

    few = FEW_LINKS * apart.count()
    for again in count():
        compared, found = compare(neighbours(placed, apart, again))
        links = found.count()
        if not links:
            break
        classes = join_classes(classes, found)
        labels = classes.select(F.col("node").alias("id"), F.col("label").alias("now")).hint("merge")
        apart = store(apart.join(labels, "id", "left").select("id", F.coalesce("now", "label").alias("label"), "size", "keys"), "apart")
        if links < few:  # another round would hardly shorten the last comparison
            break
    compared, found = compare(pairs_apart(placed, apart))
    if not found.isEmpty():
        classes = join_classes(classes, found)

    of_text = texts.join(classes, texts["doc_id"] == classes["node"], "left").select("text_1", "text_2", F.coalesce("label", "doc_id").alias("class_id"))
    of_doc = sketched.join(of_text, ["text_1", "text_2"]).groupBy("doc_id").agg(F.min("class_id").alias("class_id"))
    return docs.select("doc_id").join(of_doc, "doc_id", "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))


def keep_first(docs: DataFrame) -> DataFrame:
    """The input rows that are the first of their class, with all their columns."""
    later = near_copies(docs).where("class_id < doc_id").select("doc_id").distinct()
    return docs.join(later, "doc_id", "left_anti").select(docs.columns)
