"""Near-duplicate line removal using an exact set-similarity join.

The join is PPJoin (Xiao, Wang, Lin and Yu, WWW 2008). Each line is represented as a set of words,
ordered from rare to common. Two similar sets must share a word in their short prefixes, so only
prefixes are shuffled. Length, positional and bitmap filters (Sandes, Teodoro and Melo, 2017) then
prune pairs that cannot be similar, and the remaining candidates are verified on their full word
sets. Words are identified by 64-bit hashes.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_intersect,
    array_join,
    array_position,
    array_size,
    bit_count,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    first,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_count,
    replace,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from namesieve.llm.expressions import let
from namesieve.llm.rows import KEY_COLUMNS, ROW_COLUMN, pack_documents, unpack_rows
from namesieve.operators.joins import SALT_COLUMN, HotKeys, lookup_join
from namesieve.runtime import (
    ROWS_PER_TASK,
    SizedDataFrame,
    checkpoint,
    freeing_shuffles,
    measure,
    scratch_table,
)

# Lines that match on these columns have the same set of words.
_SET_COLUMNS = ("set_hash", "bitmap", "size")
# Lines are ordered by these columns.
_LINE_KEY_COLUMNS = (*KEY_COLUMNS, "line")
# A prefix token shared by more sets than this is a hot key and is salted across several tasks.
_SETS_PER_TASK = 20_000
# A set of this many words saturates a single bitmap, so it also gets one per quarter of the hash
# range. The last quarter's bitmap is derived from the others.
_LARGE_SET_THRESHOLD = 90
_QUARTER_COLUMNS = ("quarter0", "quarter1", "quarter2")
_QUARTER_BOUNDS = [-(2**62), 0, 2**62]
# The prefix length and required overlap both grow by one token per this many words (Wang, Li and
# Feng, SIGMOD 2012), because two long lines often share a single rare word by chance.
_WORDS_PER_PREFIX_MATCH = 64
# Narrower set-size bands mean fewer comparisons, but more entries replicated across two bands.
_BANDS_PER_DOUBLING = 1.25
# Number of prefix entries per set used in the first matching pass.
_LEAD_ENTRIES = 2
# Sets of up to this many words have their words attached to each entry. That would take quadratic
# space for larger sets, so their candidate pairs are generated first.
_CARRIED_WORDS = 400


def remove_similar_lines(
    docs: DataFrame, threshold: float = 0.8, rarity_bits: int = 19
) -> DataFrame:
    """Remove each line of ``text`` that is a near duplicate of any earlier line.

    Lines are split on line feeds and ordered by ``doc_id``, then by position in the text. An
    earlier line counts as a match even if it is itself removed. Adds ``n_lines``, ``n_removed`` and
    ``removed_lines`` (zero-based line numbers), replacing any input columns with those names.

    Args:
        threshold: Minimum Jaccard similarity of two word sets, sensitive to case and punctuation.
        rarity_bits: Corpus word frequencies are counted in ``2 ** rarity_bits`` hash buckets. More
            buckets produce fewer candidates in a large corpus, but never change the result.

    Every row is returned. Lines with no words are always kept, and null text stays null. Rows
    without a ``doc_id`` sort last, and rows that share one are ordered by a hash of their content.
    Rows that are equal in every column are treated as one document and get the same result.
    """
    text = col(ROW_COLUMN)["text"].cast("string")
    removed = col("removed")
    newline_count = octet_length(text) - octet_length(replace(text, lit("\n")))
    return unpack_rows(
        _clean_documents(docs, threshold, rarity_bits),
        text=col("text"),
        n_lines=zeroifnull(newline_count + 1).cast("long"),
        n_removed=zeroifnull(array_size(removed)).cast("long"),
        removed_lines=coalesce(removed, array()),
    )


def filter_similar_lines(
    docs: DataFrame, threshold: float = 0.8, rarity_bits: int = 19
) -> DataFrame:
    """Like ``remove_similar_lines``, but add no columns and drop rows that lose all their words."""
    cleaned = _clean_documents(docs, threshold, rarity_bits)
    lines_with_words = regexp_count(col(ROW_COLUMN)["text"], lit(r"\S[^\n]*+"))
    all_removed = col("removed").isNotNull() & (F.size("removed") == lines_with_words)
    return unpack_rows(cleaned.filter(~all_removed), text=col("text"))


def _clean_documents(docs: DataFrame, threshold: float, rarity_bits: int) -> DataFrame:
    """Return packed rows with ``removed`` line numbers (null if none) and the cleaned ``text``."""
    packed = pack_documents(docs)
    with freeing_shuffles(docs.sparkSession):
        removed = measure(
            _find_lines_to_remove(
                packed, rarity_bits, _JaccardThreshold.at_least(threshold)
            )
        )

    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(sequence(lit(0), F.size(lines) - 1), "removed")
        return array_join(transform(remaining_indices, lambda i: lines[i]), "\n")

    text = col(ROW_COLUMN)["text"].cast("string")
    return lookup_join(packed.drop("text"), removed, KEY_COLUMNS, "left").withColumn(
        "text",
        when(col("removed").isNull(), text).otherwise(
            let(split(text, "\n"), join_remaining_lines)
        ),
    )


def _find_lines_to_remove(
    packed: DataFrame, rarity_bits: int, rule: _JaccardThreshold
) -> DataFrame:
    """Return the duplicate line numbers as ``removed``, for each document that has any."""
    lines = _materialize_line_features(packed, rarity_bits, rule)
    sets = scratch_table(
        lines.groupBy(*_SET_COLUMNS)
        .agg(
            F.min(struct(*_LINE_KEY_COLUMNS)).alias("first"),
            count("*").alias("copies"),
            *(first(name).alias(name) for name in ("prefix", *_QUARTER_COLUMNS)),
        )
        .withColumn("set_id", monotonically_increasing_id())
    )
    near_duplicates = _find_near_duplicate_sets(packed, sets, rule).withColumn(
        "repeats", lit(True)
    )
    duplicate_sets = lookup_join(
        sets.drop("prefix"), near_duplicates, "set_id", "left"
    ).filter(col("repeats") | (col("copies") > 1))
    return (
        lookup_join(
            lines.drop("prefix"),
            duplicate_sets.select(*_SET_COLUMNS, "first", "repeats"),
            _SET_COLUMNS,
        )
        .filter(col("repeats") | (struct(*_LINE_KEY_COLUMNS) != col("first")))
        .groupBy(*KEY_COLUMNS)
        .agg(sort_array(collect_list("line")).alias("removed"))
    )


@dataclass(frozen=True)
class _JaccardThreshold:
    """Predicates for Jaccard similarity >= ``shared / total``, comparing only whole numbers."""

    shared: float
    total: float

    @classmethod
    def at_least(cls, threshold: float) -> _JaccardThreshold:
        if not 0.1 <= threshold <= 1:
            raise ValueError("threshold must be from 0.1 to 1")
        return cls(
            *map(float, Fraction(threshold).limit_denominator().as_integer_ratio())
        )

    def prefix_length(self, size: Column) -> Column:
        return (
            size - ceil(size * self.shared / self.total) + _min_prefix_overlap(size)
        ).cast("int")

    def reached(self, overlap: Column, size_sum: Column) -> Column:
        return overlap * (self.shared + self.total) >= size_sum * self.shared

    def largest_partner(self, size: Column, pos: Column) -> Column:
        """Return an upper bound on the size of a set matching via the prefix entry at ``pos``."""
        overlap = least(size, size - pos + _min_prefix_overlap(size) - 1)
        return greatest(
            size, ceil(overlap * (self.shared + self.total) / self.shared) - size
        )

    def holds(self, members: Column, other: Column) -> Column:
        return self.reached(
            F.size(array_intersect(members, other)), F.size(members) + F.size(other)
        )

    def possible(self) -> Column:
        """Test prefix entries ``a`` and ``b`` against the length, positional and bitmap filters."""
        size_a, size_b = (col(f"{side}.size").cast("double") for side in "ab")
        min_size = least(size_a, size_b)
        size_sum = size_a + size_b
        length_filter = min_size * self.total >= greatest(size_a, size_b) * self.shared
        remaining = least(size_a - col("a.pos"), size_b - col("b.pos"))
        position_filter = self.reached(
            remaining + (_min_prefix_overlap(min_size) - 1), size_sum
        )

        # Each bit that differs between two bitmaps implies a word found in only one of the sets.
        bitmap_diff, *quarter_diffs = (
            col(f"a.{name}").bitwiseXOR(col(f"b.{name}"))
            for name in ("bitmap", *_QUARTER_COLUMNS)
        )
        quarter_diffs.append(
            reduce(lambda acc, x: acc.bitwiseXOR(x), quarter_diffs, bitmap_diff)
        )
        bitmap_filter = self.reached(
            (size_sum - bit_count(bitmap_diff)) * 0.5, size_sum
        )
        quarter_filter = self.reached(
            (size_sum - zeroifnull(sum(map(bit_count, quarter_diffs)))) * 0.5, size_sum
        )
        return bitmap_filter & length_filter & position_filter & quarter_filter


def _min_prefix_overlap(size: Column) -> Column:
    """Return the minimum prefix overlap of two similar sets, given the smaller set's ``size``."""
    return floor(size / _WORDS_PER_PREFIX_MATCH) + 1


def _distinct_word_hashes(line: Column) -> Column:
    """Return the distinct hashes of a line's words."""
    # Searching for and splitting on a single byte bypasses the regex engine.
    has_other_whitespace = reduce(or_, (line.contains(char) for char in "\t\v\f\r"))
    words = when(has_other_whitespace, split(line, r"\s")).otherwise(split(line, " "))
    hashes = transform(words, lambda word: xxhash64(word))
    return array_except(hashes, array(xxhash64(lit(""))))


def _materialize_line_features(
    packed: DataFrame, rarity_bits: int, rule: _JaccardThreshold
) -> DataFrame:
    """Materialize line features and return those of non-blank lines.

    Tokenizing and hashing is expensive, so the hashes are persisted for both counting and sorting.
    They stay on executor disk only until the features are written.
    """
    lines = packed.select(
        *KEY_COLUMNS, posexplode(split("text", "\n")).alias("line", "content")
    )
    hashed = lines.select(
        *_LINE_KEY_COLUMNS, _distinct_word_hashes(col("content")).alias("members")
    )
    hashed.persist(StorageLevel.DISK_ONLY)
    try:
        return scratch_table(_describe_lines(hashed, rarity_bits, rule)).filter(
            col("size") > 0
        )
    finally:
        hashed.unpersist(blocking=True)


def _rank_masks(hashed: DataFrame, bits: int) -> Column:
    """Return an array with one XOR mask per hash bucket, indexed by the top ``bits`` of the hash.

    Applying the mask replaces those bits with the bucket's frequency rank, so rare words sort
    first and distinct hashes remain distinct.
    """
    n_buckets = 2**bits
    words = hashed.select(explode("members").alias("member"))
    observed_counts = words.groupBy(
        shiftrightunsigned("member", 64 - bits).alias("id")
    ).count()
    # Add empty buckets after aggregating so that the words do not pass through a union.
    all_buckets = hashed.sparkSession.range(n_buckets).withColumn("count", lit(1))
    counts = (
        observed_counts.union(all_buckets)
        .groupBy("id")
        .agg(F.sum("count").alias("count"))
    )
    by_frequency = sort_array(
        collect_list(floor(2 * log2("count")) * n_buckets + col("id"))
    )
    ranks = transform(
        by_frequency,
        lambda code, rank: code.bitwiseAND(n_buckets - 1) * n_buckets + rank,
    )

    def build_mask(code: Column, bucket: Column) -> Column:
        signed_rank = code - n_buckets // 2
        return shiftleft(signed_rank.bitwiseXOR(bucket), 64 - bits)

    return counts.agg(transform(sort_array(ranks), build_mask)).scalar()


def _describe_lines(
    hashed: DataFrame, rarity_bits: int, rule: _JaccardThreshold
) -> DataFrame:
    """Return each line's key, word-set fingerprint and ``prefix``."""
    bits = max(rarity_bits, 1)

    def to_token(member: Column) -> Column:
        """Map a word hash to a token that sorts rare words first."""
        mask = col("commonness")[shiftrightunsigned(member, 64 - bits)]
        # Spark only uses a primitive sort if the array's element type is non-nullable.
        return coalesce(mask.bitwiseXOR(member), lit(0))

    # A lambda cannot contain a subquery, but the planner inlines a column that is used only once.
    with_masks = hashed.withColumn("commonness", _rank_masks(hashed, bits))
    tokenized = with_masks.select(
        *_LINE_KEY_COLUMNS,
        "members",
        sort_array(transform("members", to_token)).alias("tokens"),
    )
    prefix = F.slice("tokens", 1, rule.prefix_length(F.size("tokens")))
    features = tokenized.select(
        *_LINE_KEY_COLUMNS,
        "members",
        xxhash64("tokens").alias("set_hash"),
        F.size("tokens").alias("size"),
        # 32-bit tokens halve the shuffled bytes. After sorting, collisions can only add candidates.
        transform(prefix, lambda token: F.hash(token)).alias("prefix"),
    )
    return _with_bitmaps(features)


def _with_bitmaps(lines: DataFrame) -> DataFrame:
    """Replace ``members`` with a ``bitmap``, plus per-quarter bitmaps for large sets.

    A small set is a single part. A large set is sorted together with the quarter boundaries and
    sliced at them. In both cases the lambda, which is slow, is evaluated only once per member.
    """
    is_large = col("size") >= _LARGE_SET_THRESHOLD
    with_bounds = sort_array(concat("members", lit(_QUARTER_BOUNDS)))
    split_points = (
        array_position("marked", bound).cast("int") for bound in _QUARTER_BOUNDS
    )
    spans = pairwise([lit(0), *split_points, F.size("marked") + 1])
    quarters = (F.slice("marked", start + 1, end - start - 1) for start, end in spans)
    quarter_columns = [*_QUARTER_COLUMNS, "quarter3"]
    full_bitmap = reduce(
        lambda acc, x: acc.bitwiseXOR(x), map(zeroifnull, quarter_columns)
    )
    return (
        lines.withColumn("marked", when(is_large, with_bounds))
        .withColumn(
            "parts", when(is_large, array(*quarters)).otherwise(array("members"))
        )
        .withColumns(
            {name: _bitmap(get("parts", i)) for i, name in enumerate(quarter_columns)}
        )
        .withColumns(
            {"bitmap": full_bitmap, "quarter0": when(is_large, col("quarter0"))}
        )
        .drop("members", "marked", "parts", "quarter3")
    )


def _bitmap(members: Column) -> Column:
    """Build a 64-bit bitmap by flipping the bit indexed by each member's lowest six bits."""
    zero, one = (lit(value).cast("long") for value in (0, 1))

    def flip_bit(acc: Column, member: Column) -> Column:
        return acc.bitwiseXOR(call_function("shiftleft", one, member.bitwiseAND(63)))

    return aggregate(members, zero, flip_bit)


def _find_near_duplicate_sets(
    packed: DataFrame, sets: DataFrame, rule: _JaccardThreshold
) -> DataFrame:
    """Return the ``set_id`` of each set that is similar to an earlier set.

    One earlier match is enough, so semi joins stop at the first and avoid generating all pairs in a
    large group of near duplicates. Most such sets are matched on their rarest shared tokens alone.
    """
    exploded = sets.select("*", posexplode("prefix").alias("pos", "token"))
    entries = exploded.drop("set_hash", "first", "copies", "prefix")
    hot = HotKeys(
        entries, ["token"], min(_SETS_PER_TASK, ROWS_PER_TASK.of(sets.sparkSession))
    )
    candidates = _suspects(entries, hot, rule)
    candidates = checkpoint(candidates.join(sets.select("set_id", "first"), "set_id"))
    full_sets = checkpoint(_attach_set_members(packed, candidates, rule))
    lead_entries = _salt_to_bucket(
        hot.scatter(full_sets.select("*", inline("leads")).drop("leads"))
    )
    matched = measure(_find_matching_probes(lead_entries, lead_entries, rule))

    unmatched = lookup_join(candidates, matched, "set_id", "left_anti")
    probes = _salt_to_bucket(hot.replicate(unmatched))
    index = _salt_to_bucket(hot.scatter(candidates))
    members = full_sets.select("set_id", "members")
    return matched.frame.union(_filter_and_verify_probes(probes, index, members, rule))


def _salt_to_bucket(salted: DataFrame) -> DataFrame:
    """Rename the salt column to ``bucket`` so that it does not collide with later joins' salts."""
    return salted.withColumnRenamed(SALT_COLUMN, "bucket")


def _suspects(entries: DataFrame, hot: HotKeys, rule: _JaccardThreshold) -> DataFrame:
    """Find prefix entries that may have a match, using a self semi join that reuses one shuffle.

    Similar sets have similar sizes, so entries are only compared within a size band. Each entry is
    also replicated to the higher bands that could contain a match.
    """
    non_hot = hot.without_hot(entries) if hot else entries
    size_range = col("size"), rule.largest_partner(col("size"), col("pos"))
    bands = sequence(*(floor(log2(size) * _BANDS_PER_DOUBLING) for size in size_range))
    # Pack token and band into one join key, which is as compact and fast to sort as the token.
    join_key = shiftleft(col("token").cast("long"), 8) + col("band")
    banded = (
        non_hot.withColumn("band", explode(bands))
        .withColumn("token", join_key)
        .drop("band")
    )
    join_condition = (col("a.token") == col("b.token")) & (
        col("a.set_id") != col("b.set_id")
    )
    candidates = banded.alias("a").join(
        banded.alias("b"), rule.possible() & join_condition, "left_semi"
    )
    candidates = candidates.withColumn("token", shiftright("token", 8).cast("int"))
    # Partition by set_id so that deduplication and the later join to the sets share one shuffle.
    candidates = candidates.repartition("set_id").distinct()
    return candidates.unionByName(hot.only_hot(entries)) if hot else candidates


def _attach_set_members(
    packed: DataFrame, candidates: DataFrame, rule: _JaccardThreshold
) -> DataFrame:
    """Return the sets that have enough candidate entries, with their ``leads`` and ``members``.

    ``leads`` holds a set's first candidate entries. Its members are recomputed from the line where
    the set first occurs.
    """
    entry = struct("pos", "token", "bitmap", *_QUARTER_COLUMNS)
    aggregated = candidates.groupBy("set_id", "size", "first").agg(
        F.slice(sort_array(collect_list(entry)), 1, _LEAD_ENTRIES).alias("leads"),
        (
            count("*") >= _min_prefix_overlap(col("size") * rule.shared / rule.total)
        ).alias("enough"),
    )
    sets = checkpoint(aggregated.filter("enough").drop("enough"))
    line_refs = sets.select("set_id", "first.*")
    refs_by_doc = line_refs.groupBy(*KEY_COLUMNS).agg(
        collect_list(struct("set_id", "line")).alias("wanted")
    )

    def select_lines(lines: Column) -> Column:
        return transform(
            "wanted", lambda ref: ref.withField("content", lines[ref["line"]])
        )

    texts = lookup_join(packed.select(*KEY_COLUMNS, "text"), refs_by_doc, KEY_COLUMNS)
    selected_lines = texts.select(inline(let(split("text", "\n"), select_lines)))
    members = _distinct_word_hashes(col("content")).alias("members")
    return sets.join(selected_lines.select("set_id", members), "set_id")


def _earlier_candidate_condition(rule: _JaccardThreshold) -> Column:
    same_bucket = (col("a.token") == col("b.token")) & (
        col("a.bucket") == col("b.bucket")
    )
    return same_bucket & rule.possible() & (col("a.first") > col("b.first"))


def _find_matching_probes(
    probes: DataFrame, index: DataFrame, rule: _JaccardThreshold
) -> DataFrame:
    """Return the ``set_id`` of each probe whose ``members`` are similar to an earlier set's."""
    is_match = _earlier_candidate_condition(rule) & rule.holds(
        col("a.members"), col("b.members")
    )
    matched = probes.alias("a").join(index.alias("b"), is_match, "left_semi")
    return matched.select("set_id").distinct()


def _filter_and_verify_probes(
    probes: DataFrame, index: DataFrame, members: DataFrame, rule: _JaccardThreshold
) -> DataFrame:
    """Like ``_find_matching_probes``, but only join ``members`` to entries passing the filters."""
    filtered_probes = measure(
        probes.alias("a").join(
            index.alias("b"), _earlier_candidate_condition(rule), "left_semi"
        )
    )
    filtered_index = measure(
        lookup_join(index, filtered_probes.select("token"), "token", "left_semi")
    )

    def join_members(entries: SizedDataFrame, max_size: float) -> DataFrame:
        return lookup_join(
            members.filter(F.size("members") <= max_size), entries, "set_id"
        )

    max_match_size = _CARRIED_WORDS * rule.total / rule.shared
    matched = _find_matching_probes(
        join_members(filtered_probes, _CARRIED_WORDS),
        join_members(filtered_index, max_match_size),
        rule,
    )
    large_probes = filtered_probes.frame.filter(col("size") > _CARRIED_WORDS)
    pairs = measure(_candidates(large_probes, filtered_index.frame, rule))
    return (
        matched.union(_verify_pairs(pairs.frame, members, rule))
        if pairs.rows
        else matched
    )


def _candidates(
    probes: DataFrame, index: DataFrame, rule: _JaccardThreshold
) -> DataFrame:
    """Return the candidate (``set_id``, ``earlier_id``) pairs with sufficient prefix overlap."""
    entry_pairs = probes.alias("a").join(
        index.alias("b"), _earlier_candidate_condition(rule)
    )
    min_overlap = _min_prefix_overlap(least("a.size", "b.size")).alias("needed")
    overlap_counts = entry_pairs.groupBy(
        "a.set_id", col("b.set_id").alias("earlier_id"), min_overlap
    ).count()
    return overlap_counts.filter(col("count") >= col("needed")).select(
        "set_id", "earlier_id"
    )


def _verify_pairs(
    pairs: DataFrame, members: DataFrame, rule: _JaccardThreshold
) -> DataFrame:
    """Return the distinct ``set_id`` values of the pairs that meet the similarity threshold."""
    with_members = pairs.join(members.toDF("earlier_id", "earlier"), "earlier_id").join(
        members, "set_id"
    )
    similar = with_members.filter(rule.holds(col("members"), col("earlier")))
    return similar.select("set_id").distinct()
