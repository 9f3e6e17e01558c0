"""An exact Jaccard self-join of documents on word shingles, by grouped prefix filtering.

After Bouros, Ge and Mamoulis (2012): sets with the same prefix and size form a group. Groups are
joined on the shingles of their prefixes and filtered by size and position. Only the pairs of groups
that remain are expanded to their members, and those are verified on their whole sets.

Copies are one set from the start. Components don't need every link either: each set first meets a
few central neighbours, and the full join then skips all pairs that are connected already. So a
large family of near copies costs about as much as it has members.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from starsift.llm import frames, shingle_prefixes
from starsift.llm.shingle_prefixes import PartitioningConfig
from starsift.operators import listings
from starsift.operators.skew import join_lookup
from starsift.scratch import checkpoint

# The groups that share a shingle are joined in slices of about this many.
_GROUPS_PER_SLICE = 256


class JaccardJoin:
    """Links documents whose shingle sets have ``100 * intersection >= min_percent * union``.

    Words are separated by ASCII white space, and A-Z count as lower case. A text with fewer than
    ``shingle_words`` words has them all as its one shingle. A null or wordless text has none and is
    linked with nothing. Every row stands for its own text, also where ids are null or repeated.
    Shingles and sets are compared by 64-bit hashes.

    Making the join reads the documents three times and keeps what its methods need.
    """

    def __init__(
        self,
        docs: DataFrame,
        shingle_words: int = 5,
        min_percent: int = 80,
        sizing: PartitioningConfig = PartitioningConfig(),
    ) -> None:
        if shingle_words < 1 or not 0 < min_percent <= 100:
            raise ValueError(
                "Shingles need a word, and min_percent must be from 1 to 100."
            )
        self._docs, self._percent = docs, min_percent
        self._rows = checkpoint(shingle_prefixes.profile_documents(docs, shingle_words))
        self._sets = checkpoint(
            self._rows.filter(col("size") > 0)
            .groupBy("set_id", "size")
            .agg(F.min(_doc_sort_key()).alias("first"))
            .select("set_id", "size", "first.doc_id", "first.row_key")
        )
        prefixes = shingle_prefixes.find_shared_prefixes(
            docs, self._rows, shingle_words, min_percent, sizing
        )
        self._prefixes = checkpoint(_filter_overlapping_prefixes(checkpoint(prefixes)))
        keyed = docs.select(frames.row_key().alias("row_key"), "text")
        needed = frames.join_numeric_table(
            keyed, self._prefixes.select("row_key"), "row_key", "semi"
        )
        self._contents = checkpoint(
            shingle_prefixes.get_distinct_shingle_sets(needed, shingle_words)
        )

    def membership(self) -> DataFrame:
        """Every row's ``n_shingles``, and as ``representative`` the smallest id with its set."""
        return self._for_each_row(self._sets, "representative")

    def links(self) -> DataFrame:
        """All links between representatives (``doc_a``, ``doc_b``), with their ``similarity``."""
        unlabelled = self._prefixes.withColumn("label", lit(None).cast("long"))
        links = self._verified(self._candidates(unlabelled))
        for end in "ab":
            names = self._sets.select("set_id", "doc_id").toDF(end, f"{end}_id")
            links = join_lookup(links, names, [end])
        return links.select(
            least("a_id", "b_id").alias("doc_a"),
            greatest("a_id", "b_id").alias("doc_b"),
            "similarity",
        )

    def components(self) -> DataFrame:
        """Every row's ``n_shingles``, and as ``component_id`` the smallest id that links reach."""
        return self._for_each_row(self._leaders(), "component_id")

    def one_per_component(self) -> DataFrame:
        """The documents without their copies and near copies, with all their columns.

        Of each component the row with the smallest id stays, and only once if it is repeated.
        Rows without words all stay.
        """
        key, fate = (
            frames.unique_column_name(self._docs, name) for name in ("key", "fate")
        )
        leaders = self._leaders().select("set_id", col("row_key").alias("leader"))
        special = (
            join_lookup(
                self._rows.filter(col("size") > 0), leaders, ["set_id"], "inner"
            )
            .groupBy(
                col("row_key").alias(key), (col("row_key") == col("leader")).alias(fate)
            )
            .count()
            .filter(~col(fate) | (col("count") > 1))
            .drop("count")
        )
        keyed = self._docs.withColumn(key, frames.row_key())
        judged = frames.join_numeric_table(keyed, special, key, "left")
        repeated_leaders = judged.filter(col(fate)).dropDuplicates([key])
        return judged.filter(col(fate).isNull()).union(repeated_leaders).drop(key, fate)

    def _for_each_row(self, sets: DataFrame, name: str) -> DataFrame:
        table = sets.select("set_id", col("doc_id").alias(name))
        rows = join_lookup(
            self._rows.select("doc_id", "set_id", "size"), table, ["set_id"]
        )
        return rows.select(
            "doc_id",
            col("size").alias("n_shingles"),
            coalesce(name, "doc_id").alias(name),
        )

    def _leaders(self) -> DataFrame:
        """Each set with the ``doc_id`` and ``row_key`` of the first row of its component."""
        first_links = checkpoint(self._verified(self._central_candidates()))
        labelled = self._prefixes.join(_label_components(first_links), "set_id", "left")
        links = checkpoint(
            first_links.union(self._verified(self._candidates(labelled)))
        )
        members = checkpoint(
            self._sets.join(_label_components(links), "set_id", "left").withColumn(
                "label", coalesce("label", "set_id")
            )
        )
        firsts = members.groupBy("label").agg(F.min(_doc_sort_key()).alias("first"))
        return join_lookup(
            members.select("set_id", "label"), firsts, ["label"], "inner"
        ).select("set_id", "first.doc_id", "first.row_key")

    def _central_candidates(self) -> DataFrame:
        """Pairs each group's members with the most central set under each shingle of its prefix.

        Central is the set with the fewest rarer shingles, such as an original among edited copies.
        """
        members = self._prefixes.withColumn("group", xxhash64("size", "prefix"))
        groups = members.groupBy("group", "size", "n_unique", "prefix")
        entries = _explode_prefixes(
            groups.agg(F.min("set_id").alias("head")), "group", "head"
        )
        centre = F.min(struct(col("size") - col("rest"), "head", "size", "rest"))
        centres = (
            join_lookup(
                entries,
                entries.groupBy("key").agg(centre.alias("centre")),
                ["key"],
                "inner",
            )
            .filter(self._may_link("size", "rest", "centre.size", "centre.rest"))
            .select("group", "centre.head")
            .distinct()
        )
        expanded = join_lookup(
            members.select("group", "set_id"), centres, ["group"], "inner"
        )
        return _distinct_pairs(expanded.select("set_id", "head"))

    def _candidates(self, labelled: DataFrame) -> DataFrame:
        """All pairs of sets that pass the filters, except those that have the same ``label``."""
        members = checkpoint(
            labelled.withColumn("group", xxhash64("size", "prefix", "label"))
        )
        groups = members.drop("set_id", "row_key").dropDuplicates(["group"])
        pairs = self._group_pairs(_explode_prefixes(groups, "group", "label"))
        for end in "ab":
            expansion = members.select("group", "set_id").toDF(end, f"{end}_id")
            pairs = join_lookup(pairs, expansion, [end], "inner")
        return _distinct_pairs(pairs.select("a_id", "b_id"))

    def _group_pairs(self, entries: DataFrame) -> DataFrame:
        """Under each shingle, the groups outside its largest component meet all groups."""
        tallies = entries.groupBy("key", "label").agg(
            count("*").alias("n"), F.min("size").alias("smallest")
        )
        # The label breaks ties, so that a task that is run again names the same component.
        largest = F.max(when(col("label").isNotNull(), struct("n", "label"))).label
        lists = tallies.groupBy("key").agg(
            largest.alias("largest"),
            F.min("smallest").alias("smallest"),
            ceil(F.sum("n") / _GROUPS_PER_SLICE).alias("n_slices"),
            ((count("*") > 1) | (count("label") == 0)).alias("unsettled"),
        )
        entries = checkpoint(
            join_lookup(entries, lists.filter("unsettled"), ["key"], "inner").filter(
                self._enough(col("rest"), col("size"), col("smallest"))
            )
        )
        entry = struct("group", "label", "size", "rest")
        outsiders = entries.filter(
            col("label").isNull() | (col("label") != col("largest"))
        )
        every_slice = explode(sequence(lit(0).cast("long"), col("n_slices") - 1))
        sliced = entries.select(
            "key", pmod("group", "n_slices").alias("slice"), entry.alias("b")
        )
        return (
            outsiders.select("key", every_slice.alias("slice"), entry.alias("a"))
            .join(sliced, ["key", "slice"])
            .filter(coalesce(col("a.label") != col("b.label"), lit(True)))
            .filter(self._may_link("a.size", "a.rest", "b.size", "b.rest"))
            .select(
                least("a.group", "b.group").alias("a"),
                greatest("a.group", "b.group").alias("b"),
            )
            .distinct()
        )

    def _verified(self, pairs: DataFrame) -> DataFrame:
        for end in "ab":
            pairs = join_lookup(
                pairs, self._contents.toDF(end, f"{end}_set"), [end], "inner"
            )
        # As the output of a generator, the intersection isn't copied into the filter below.
        overlap = explode(array(size(array_intersect("a_set", "b_set")).cast("long")))
        size_a, size_b = (size(f"{end}_set").cast("long") for end in "ab")
        shared = col("overlap")
        return (
            pairs.withColumn("overlap", overlap)
            .filter(self._enough(shared, size_a, size_b))
            .select("a", "b", (shared / (size_a + size_b - shared)).alias("similarity"))
        )

    def _may_link(self, size_a: str, rest_a: str, size_b: str, rest_b: str) -> Column:
        """Two sets overlap by no more than either has left from their first common shingle on."""
        return self._enough(least(rest_a, rest_b), col(size_a), col(size_b))

    def _enough(self, overlap: Column, size_a: Column, size_b: Column) -> Column:
        return 100 * overlap >= self._percent * (size_a + size_b - overlap)


def _doc_sort_key() -> Column:
    return struct(col("doc_id").isNull(), "doc_id", "row_key")


def _filter_overlapping_prefixes(prefixes: DataFrame) -> DataFrame:
    """The sets whose prefix has a key in common with that of another."""
    uses = prefixes.select("set_id", explode("prefix").alias("key"))
    shared = uses.groupBy("key").count().filter(col("count") > 1)
    meeting = join_lookup(uses, shared, ["key"], "semi").select("set_id").distinct()
    return prefixes.join(meeting, "set_id", "semi")


def _explode_prefixes(groups: DataFrame, *columns: str) -> DataFrame:
    """One row per ``key`` of a prefix, with the ``rest`` of the set from that shingle on."""
    exploded = groups.select("*", posexplode("prefix").alias("place", "key"))
    rest = col("size") - col("n_unique") - col("place")
    return exploded.select("key", "size", rest.alias("rest"), *columns)


def _distinct_pairs(pairs: DataFrame) -> DataFrame:
    proper = pairs.toDF("a", "b").filter(col("a") != col("b"))
    return proper.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _label_components(links: DataFrame) -> DataFrame:
    """Each linked set with a ``label``: the id of one set of its component."""
    n_tasks = max(1, math.ceil(links.count() / listings.MAX_EDGES_IN_MEMORY))
    named = links.select(*(col(end).cast("string") for end in "ab")).repartition(
        n_tasks
    )
    return listings.components(named).select(
        col("node").cast("long").alias("set_id"), col("label").cast("long")
    )
