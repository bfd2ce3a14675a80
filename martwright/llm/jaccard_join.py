"""Exact Jaccard similarity self-join on word shingles, using a token-group matrix (Li, Yu and Koudas, "LES3", 2021).

1. Deduplicate identical shingle sets, and prune sets with too many shingles that occur in no other document.
2. Partition similar sets into groups of bounded size, and store the union of each group's shingles.
3. Index the unions by shingle. This token-group matrix identifies the groups that share enough shingles with a set.
4. Use a set's overlap with a group's union as an upper bound on its overlap with any member of that group, and compare
   the sets exactly only if the bound reaches the threshold.

Grouping affects only performance, never the result. Tasks hold at most two groups per row, and document pairs are never
materialized. For a cluster of distinct but similar texts, the cost is still quadratic in the number of groups it spans,
as is the number of links. Shingles are compared by their 64-bit hashes.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    first,
    floor,
    greatest,
    least,
    lit,
    make_valid_utf8,
    median,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type
from xxhash import xxh3_128_digest

from martwright.llm.batches import (
    Batches,
    list_array_from_arrays,
    map_batches,
    with_arrow_columns,
)
from martwright.llm.documents import (
    DOC_KEY_COLUMNS,
    select_key_and_text,
    select_one_per_key,
    exclude_by_keys,
)
from martwright.llm.token_groups import GROUP_TYPE, Group, Similarity, compare_groups
from martwright.operators.components import find_connected_components
from martwright.operators.joins import lookup
from martwright.operators.ranking import with_row_numbers
from martwright.operators.sieve import BloomFilter
from martwright.sources.scratch import materialize

# A set occupies one slot in its group per this many shingles, rounded up.
_SHINGLES_PER_SLOT = 1024
_BOTTOM_K_SHINGLES = 12
_BLOCKING_KEY_SHINGLES = 3


def link_documents(
    docs: DataFrame, similarity: Similarity = Similarity(), slots_per_group: int = 1024
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `n_links` for each row of `docs` (doc_id, text).

    `component_id` is the minimum id in the row's connected component, including its own, and `n_links` is the number of
    other rows directly linked to it. Text is tokenized on ASCII whitespace, with A to Z lowercased.

    Null or blank texts have no shingles or links, and long texts are not truncated. The similarity threshold is
    inclusive. Duplicate rows link to each other, and a null id is the minimum only if the component has no other id.
    Other columns are ignored, and empty input produces empty output.
    """
    components = _assign_components(docs, similarity, slots_per_group)
    component_id = coalesce("first.doc_id", "doc_id").alias("component_id")
    return components.select("doc_id", "n_shingles", component_id, "n_links")


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep one row per `link_documents` component, choosing the minimum id and leaving its columns unchanged."""
    is_first = col("doc_id").eqNullSafe(col("first.doc_id")) & (
        col("text_hash") == col("first.text_hash")
    )
    linked = _assign_components(docs, similarity).where(col("n_links") > 0)
    key_counts = materialize(
        linked.groupBy(*DOC_KEY_COLUMNS, is_first.alias("is_first")).count()
    )
    duplicate_keys = key_counts.where(~col("is_first") | (col("count") > 1))
    return exclude_by_keys(docs, duplicate_keys).union(
        select_one_per_key(docs, duplicate_keys.where("is_first"))
    )


def _assign_components(
    docs: DataFrame, similarity: Similarity, slots_per_group: int = 1024
) -> DataFrame:
    """Return each row's key, `n_shingles`, `n_links` and the key of its component's representative row (`first`)."""
    texts = select_key_and_text(docs)
    summaries = materialize(_summarize_shingles(texts, similarity))
    sets = materialize(_deduplicate_shingle_sets(summaries))
    members = materialize(
        _assign_groups(
            _filter_candidate_sets(sets, summaries, texts, similarity), slots_per_group
        )
    )
    groups = materialize(_build_group_unions(members, texts, similarity))
    links = materialize(
        _compare_group_pairs(
            groups, _find_candidate_group_pairs(groups, similarity), similarity
        )
    )

    roots = find_connected_components(links, "set_id", "anchor").withColumnRenamed(
        "node", "set_id"
    )
    degrees = links.groupBy("set_id").agg(F.sum("n_links").alias("n_links"))
    connected = sets.join(degrees, "set_id", "left").join(roots, "set_id", "left")
    connected = connected.select(
        "fingerprint",
        "first",
        coalesce("root", "set_id").alias("root"),
        (coalesce("n_links", lit(0)) + col("copies") - 1).alias("n_links"),
    )
    connected = materialize(connected.where(col("n_links") > 0))
    representatives = connected.groupBy("root").agg(F.min("first").alias("first"))
    joined = lookup(
        summaries,
        lookup(connected.drop("first"), representatives, "root"),
        "fingerprint",
    )
    return joined.select(
        *DOC_KEY_COLUMNS,
        "n_shingles",
        "first",
        coalesce("n_links", lit(0)).alias("n_links"),
    )


def _summarize_shingles(texts: DataFrame, similarity: Similarity) -> DataFrame:
    def summarize(batch: pa.Array) -> tuple:
        sets = similarity.shingle_sets(batch)
        bottom_k = list_array_from_arrays(
            [shingles[:_BOTTOM_K_SHINGLES] for shingles in sets]
        )
        return list(map(len, sets)), list(map(xxh3_128_digest, sets)), bottom_k

    return with_arrow_columns(
        texts,
        summarize,
        "n_shingles long, fingerprint binary, lowest array<long>",
        keep_source=False,
    )


def _deduplicate_shingle_sets(summaries: DataFrame) -> DataFrame:
    first_key = F.min(
        struct(col("doc_id").isNull().alias("lacks_id"), *DOC_KEY_COLUMNS)
    ).alias("first")
    grouped = summaries.where(col("n_shingles") > 0).groupBy(
        "fingerprint", "n_shingles"
    )
    sets = grouped.agg(
        first_key, count("*").alias("copies"), first("lowest").alias("lowest")
    )
    return sets.withColumn("set_id", monotonically_increasing_id())


def _filter_candidate_sets(
    sets: DataFrame, summaries: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the sets that may have a link, applying the overlap bound with all other documents as a single group.

    Pruning a set only requires a lower bound on the number of shingles unique to it, so only part of the hash range is
    counted. This sample is enough for most sets; the rest remain candidates.
    """
    max_unique_percent = 100 - similarity.percent
    sample_percent = 1.5 * max_unique_percent + 5

    def sample_shingles(batch: pa.Array) -> list[pa.Array]:
        return [
            list_array_from_arrays(
                [
                    hashes[hashes & 1023 < 10.24 * sample_percent]
                    for hashes in similarity.shingle_sets(batch)
                ]
            )
        ]

    sampled = with_arrow_columns(
        texts.select("doc_id", "text"),
        sample_shingles,
        "shingles array<long>",
        keep_source=False,
    )
    sampled = sampled.select("doc_id", explode("shingles").alias("shingle"))
    doc_freqs = sampled.groupBy("shingle").agg(
        count("*").alias("holders"), F.max("doc_id").alias("doc_id")
    )
    unique_shingles = doc_freqs.where(col("holders") == 1).select(
        "doc_id", lit(1).alias("own"), lit(0).alias("size")
    )
    # Counts are aggregated by id, so they cannot be used to prune rows that share an id.
    sizes = summaries.select(
        "doc_id", lit(0).alias("own"), col("n_shingles").alias("size")
    )
    is_isolated = (100 * F.sum("own") > max_unique_percent * F.sum("size")) & (
        count_if(col("size") > 0) == 1
    )
    candidate_ids = (
        unique_shingles.unionByName(sizes)
        .groupBy("doc_id")
        .agg(is_isolated.alias("is_alone"))
        .where(~col("is_alone"))
    )
    flat_sets = sets.select(
        "set_id", "first.doc_id", "first.text_hash", "n_shingles", "copies", "lowest"
    )
    return materialize(
        lookup(flat_sets, candidate_ids, "doc_id", "left_semi", match_nulls=True)
    )


def _assign_groups(sets: DataFrame, slots_per_group: int) -> DataFrame:
    """Assign each set a `group_id` by blocking on its lowest shingle hashes and splitting blocks into bounded groups.

    Shingles much rarer than the set's others are treated as edits specific to that set. Excluding them keeps near
    duplicates in the same block.
    """
    shingles = sets.select("set_id", explode("lowest").alias("shingle"))
    grouped = lookup(shingles, shingles.groupBy("shingle").count(), "shingle").groupBy(
        "set_id"
    )
    frequencies = grouped.agg(
        collect_list(struct("shingle", "count")).alias("cells"),
        median("count").alias("usual"),
    )
    frequent = F.filter("cells", lambda entry: 2 * entry["count"] > col("usual"))
    with_signatures = sets.join(
        frequencies.select(
            "set_id", sort_array(frequent["shingle"]).alias("signature")
        ),
        "set_id",
    )
    blocks = with_signatures.drop("lowest").withColumns(
        {
            "family": xxhash64(F.slice("signature", 1, _BLOCKING_KEY_SHINGLES)),
            "places": ceil(col("n_shingles") / _SHINGLES_PER_SLOT),
        }
    )
    ranked = with_row_numbers(
        blocks, ["family"], ["signature", "set_id"], accumulate="places"
    )
    group_index = floor((col("running_total") - col("places")) / slots_per_group)
    return ranked.select(
        *DOC_KEY_COLUMNS,
        "set_id",
        "copies",
        xxhash64("family", group_index).alias("group_id"),
    )


def _build_group_unions(
    members: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return one row per group, with its `group_id` and a `group` struct that includes the union of its shingles."""

    def build_groups(batches: Batches) -> Batches:
        for batch in batches:
            groups = []
            for group_members in batch["members"]:
                set_ids, copies, member_texts = group_members.values.flatten()
                sets = similarity.shingle_sets(member_texts)
                groups.append(
                    Group.of(set_ids.to_numpy(), copies.to_numpy(), sets).to_row()
                )
            yield pa.record_batch(
                {"group_id": batch["group_id"], "group": pa.array(groups, GROUP_TYPE)}
            )

    joined = lookup(
        BloomFilter(DOC_KEY_COLUMNS, members).passing(texts),
        members,
        DOC_KEY_COLUMNS,
        "inner",
        match_nulls=True,
    )
    member = struct("set_id", "copies", make_valid_utf8("text").alias("text"))
    members_by_group = joined.groupBy("group_id").agg(
        collect_set(member).alias("members")
    )
    return map_batches(
        members_by_group,
        build_groups,
        f"group_id long, group {from_arrow_type(GROUP_TYPE).simpleString()}",
    )


def _find_candidate_group_pairs(groups: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the (`group_id`, `other_id`) pairs that may contain a link according to the token-group matrix."""

    def generate_probes(batches: Batches) -> Batches:
        for batch in batches:
            results = []
            for group_id, group, shared in zip(
                batch["group_id"].to_numpy(), batch["group"], batch["shared"]
            ):
                shingles, n_groups = (
                    field.to_numpy() for field in shared.values.flatten()
                )
                probes = Group.from_row(group).probes(
                    shingles, n_groups, similarity.percent
                )
                results.append(
                    {"group_id": np.full(len(probes["shingle"]), group_id)} | probes
                )
            yield pa.record_batch(
                {
                    name: np.concatenate([result[name] for result in results])
                    for name in results[0]
                }
            )

    matrix = groups.select("group_id", explode("group.union").alias("shingle"))
    group_counts = (
        matrix.groupBy("shingle")
        .agg(count("*").alias("n_groups"))
        .where(col("n_groups") > 1)
    )
    shared = lookup(matrix, group_counts, "shingle", "inner").groupBy("group_id")
    shared = shared.agg(collect_list(struct("shingle", "n_groups")).alias("shared"))
    schema = (
        "group_id long, shingle long, smallest long, largest long, is_leading boolean"
    )
    probes = materialize(
        map_batches(groups.join(shared, "group_id"), generate_probes, schema)
    )

    matches = (
        probes.where("is_leading").alias("small").join(probes.alias("large"), "shingle")
    )
    id_cols = "small.group_id", "large.group_id"
    size_filter = (col("small.smallest") <= col("large.largest")) & (
        100 * col("small.largest") >= similarity.percent * col("large.smallest")
    )
    pairs = matches.where(size_filter & (col(id_cols[0]) != col(id_cols[1])))
    return materialize(
        pairs.select(
            least(*id_cols).alias("group_id"), greatest(*id_cols).alias("other_id")
        ).distinct()
    )


def _compare_group_pairs(
    groups: DataFrame, pairs: DataFrame, similarity: Similarity
) -> DataFrame:
    """Run `compare_groups` within each group and between the groups of each candidate pair."""

    def compare(batches: Batches) -> Batches:
        for batch in batches:
            links = []
            for row, other_row in zip(batch["group"], batch["other"]):
                group = Group.from_row(row)
                other = Group.from_row(other_row) if other_row.is_valid else group
                links.append(
                    np.array(
                        list(compare_groups(group, other, similarity)), np.int64
                    ).reshape(-1, 3)
                )
            yield pa.record_batch(
                list(np.concatenate(links).T), names=["set_id", "anchor", "n_links"]
            )

    candidates = BloomFilter(
        ["group_id"], pairs, pairs.select(col("other_id").alias("group_id"))
    ).passing(groups)
    inter_group = lookup(
        lookup(pairs, candidates, "group_id", "inner"),
        candidates.toDF("other_id", "other"),
        "other_id",
        "inner",
    )
    intra_group = groups.where(size("group.set_ids") > 1).select("group")
    comparisons = inter_group.select("group", "other").unionByName(
        intra_group, allowMissingColumns=True
    )
    return map_batches(comparisons, compare, "set_id long, anchor long, n_links long")
