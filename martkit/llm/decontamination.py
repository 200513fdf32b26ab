"""Detect benchmark contamination, including copies with different numbers, names and units.

Items and documents are converted to ``templates``, whose sliding windows (n-grams) are hashed and
joined. Windows that match at the same offset between item and document form an *alignment*. An
alignment is consistent if its slot substitutions look like those of a rewritten question: each name
or unit always maps to the same replacement, and distinct names stay distinct. Numbers may change
freely, since equal numbers in a question are often coincidental. A long verbatim match counts
regardless of the surrounding slots; otherwise a single misspelled name would hide an entire copy.

A window that is mostly slots is weak evidence, but a *run* of such windows at consecutive positions
may be sufficient. Alignments are therefore extended over adjacent tokens whose templates match.
Every window is also joined on its lowercased literal tokens, to find copies that differ in case.
When a name or number has a different word count than in the item, which shifts later tokens, the
texts are aligned on their second variant (``reading``), in which each such slot is a single token.

The windows a document shares with the benchmark form its *excerpt*, which records only which names
and units are equal, not their values. Each distinct excerpt is aligned once. This avoids pairing a
template shared by thousands of items with each of the millions of documents that instantiate it.

The module uses only Spark SQL functions; no Python runs on the executors.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    bit_or,
    bit_xor,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    dense_rank,
    explode,
    expr,
    flatten,
    get,
    greatest,
    inline_outer,
    least,
    length,
    lit,
    lower,
    nullif,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from martkit.llm.corpus import select_ids_and_texts, deduplicate_by_id
from martkit.llm.steps import store, stores_result
from martkit.llm.templates import (
    NAME,
    UNIT,
    is_slot,
    text_variants,
    to_template,
    joiner_signature,
    tokenize,
)
from martkit.operators.grouping import prepare_for_skew_join

# The broadcast Bloom filter is capped at 2^22 64-bit words, regardless of benchmark size.
# With ten million item windows, its false positive rate is 0.3%.
FILTER_WORDS = 1 << 22

# Sentinel added to the hash of a literal window that must match a whole text. Never a real token.
_END_OF_TEXT = "<end>"


@dataclass(frozen=True)
class ContaminationRules:
    """Thresholds that determine when a document leaks a benchmark item.

    Windows are ``width`` tokens long, or the length of the item if it is shorter. A window with
    fewer than ``min_fixed_words`` non-slot words is a weak template: it must match verbatim or be
    part of a run with that many fixed words. An item with fewer than ``min_fixed_words`` tokens and
    fewer than ``min_letters`` characters in them, such as "Yes", often occurs by chance, so it only
    matches a document that contains nothing else.

    An item leaks when consistent alignments cover ``min_tokens`` of its tokens (or all of a shorter
    item) and the document shares at least that many with the benchmark. If an alignment is
    inconsistent only because of its weak templates, it counts without them. In other inconsistent
    alignments only the verbatim windows count, provided they cover ``min_quoted`` tokens.
    ``tied_slots`` lists the slot types whose equal values must stay equal after substitution.
    """

    width: int = 8
    min_fixed_words: int = 4
    min_tokens: int = 13
    min_quoted: int = 20
    tied_slots: Sequence[str] = (NAME, UNIT)
    min_letters: int = 12

    def __post_init__(self):
        if not 1 <= self.min_fixed_words <= self.width:
            raise ValueError("min_fixed_words must lie between 1 and width")


@stores_result
def find_benchmark_leaks(
    documents: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Return one row per document and benchmark item (``item_id``, ``text``) that it leaks.

    ``options`` are the fields of ``ContaminationRules``. The output columns are ``doc_id``,
    ``item_id``, ``n_matched``, ``coverage`` (the fraction of the item matched) and ``rewritten``
    (whether a slot value changed). ``flag_contaminated`` and ``drop_contaminated`` apply the same
    criteria without materializing these pairs.

    Documents and items without tokens never match, and long texts are not truncated. Rows with a
    null ``doc_id`` are dropped, and duplicate IDs keep the maximum text. Duplicate items count
    once, items that share an ID report their best match, and a null ``item_id`` is treated as a
    regular ID. Other columns are ignored. An empty input produces no rows.
    """
    doc_excerpts, leaks = _search_benchmark(
        documents, benchmark, ContaminationRules(**options)
    )
    return doc_excerpts.join(prepare_for_skew_join(leaks), "excerpt").drop("excerpt")


def flag_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Summarize ``find_benchmark_leaks`` with one row per document.

    Returns ``doc_id``, ``contaminated``, ``n_items``, and the ``item_id``, ``coverage`` and
    ``rewritten`` of the item with the highest coverage, breaking ties by highest ID. A clean
    document has a null ``item_id`` and a coverage of 0.
    """
    contaminated = _find_contaminated_documents(
        documents, benchmark, ContaminationRules(**options)
    )
    doc_ids = documents.select(col("doc_id").cast("long")).dropna().distinct()
    return doc_ids.join(contaminated, "doc_id", "left").select(
        "doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        zeroifnull("n_items").alias("n_items"),
        "best.item_id",
        zeroifnull("best.coverage").alias("coverage"),
        coalesce("best.rewritten", lit(False)).alias("rewritten"),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Drop the documents that ``find_benchmark_leaks`` reports, preserving all columns."""
    contaminated = _find_contaminated_documents(
        documents, benchmark, ContaminationRules(**options)
    ).select("doc_id")
    documents = deduplicate_by_id(documents)
    return documents.join(
        contaminated, documents["doc_id"] == contaminated["doc_id"], "left_anti"
    )


@stores_result
def _find_contaminated_documents(
    documents: DataFrame, benchmark: DataFrame, rules: ContaminationRules
) -> DataFrame:
    doc_excerpts, leaks = _search_benchmark(documents, benchmark, rules)
    best_match = F.max(struct("coverage", "item_id", "rewritten"))
    leak_summary = leaks.groupBy("excerpt").agg(
        count("*").alias("n_items"), best_match.alias("best")
    )
    return doc_excerpts.join(prepare_for_skew_join(leak_summary), "excerpt").drop(
        "excerpt"
    )


def _search_benchmark(
    documents: DataFrame, benchmark: DataFrame, rules: ContaminationRules
) -> tuple[DataFrame, DataFrame]:
    """Return the ``doc_id`` to ``excerpt`` mapping and the items leaked by each excerpt."""
    index = store(_build_item_windows(benchmark, rules))
    widths = {
        rules.width,
        *(n for (n,) in index.select(size("values")).distinct().collect()),
    }
    windows = _find_candidate_windows(
        select_ids_and_texts(documents), index.select("hash"), sorted(widths)
    )
    excerpts = store(_build_excerpts(store(windows), index, list(rules.tied_slots)))
    matches = _match_windows(
        excerpts.drop("doc_id").distinct(), index, rules.min_fixed_words
    )
    return excerpts.select("doc_id", "excerpt").distinct(), _leaks(matches, rules)


def _build_excerpts(
    windows: DataFrame, index: DataFrame, tied_slots: list[str]
) -> DataFrame:
    """Keep the windows that could leak an item and add a 128-bit digest of them per document.

    Details that cannot affect the result are normalized away first: the starting offset in the
    document and the slot values. In ``found``, each tied slot value is replaced by the position of
    its first occurrence.
    """
    hash_thresholds = index.groupBy("hash").agg(F.min("needed").alias("needed"))
    position = col("position")
    end = col("position") + size("found")
    by_document = Window.partitionBy("doc_id")
    by_variant = Window.partitionBy("doc_id", "reading")
    preceding_rows = by_variant.orderBy("position").rowsBetween(
        Window.unboundedPreceding, -1
    )
    n_new_tokens = greatest(
        end - greatest(position, F.max(end).over(preceding_rows)), lit(0)
    )
    # Offset each text variant by 2^32 so that no alignment can span two variants.
    rebased_position = (
        position - F.min(position).over(by_variant) + col("reading") * 2**32
    )
    tokens = transform(
        "found", lambda value, i: struct(i.alias("n"), value.alias("value"))
    )
    tied_tokens = F.filter(
        tokens, lambda token: get("types", token["n"]).isin(tied_slots)
    )
    by_value = Window.partitionBy("doc_id", "reading", "value")
    first_position = F.min(position + col("n")).over(by_value)
    content_columns = [
        "reading",
        "position",
        "hash",
        "n_shared",
        "found_types",
        "found_ties",
    ]
    digest_parts = [
        bit_xor(xxhash64(lit(salt), *content_columns, "found")) for salt in range(2)
    ]
    return (
        windows.join(prepare_for_skew_join(hash_thresholds), "hash")
        .withColumn("fresh", n_new_tokens)
        .withColumns(
            {"n_shared": F.sum("fresh").over(by_variant), "position": rebased_position}
        )
        .where(col("n_shared") >= col("needed"))
        .withColumns(
            {
                "found_types": xxhash64("types"),
                "found_ties": joiner_signature(col("found")),
            }
        )
        .select("doc_id", *content_columns, inline_outer(tied_tokens))
        .withColumn(
            "label", when(col("n").isNotNull(), struct("n", first_position.alias("at")))
        )
        .groupBy("doc_id", *content_columns)
        .agg(sort_array(collect_set("label"))["at"].alias("found"))
        .withColumn(
            "excerpt",
            concat_ws(":", *(F.hex(part.over(by_document)) for part in digest_parts)),
        )
    )


def _match_windows(
    excerpts: DataFrame, index: DataFrame, min_fixed_words: int
) -> DataFrame:
    """Return matching windows that qualify alone or in a run, with their offset as ``distance``.

    Only seeds are joined on hash alone. Other windows are also joined on the position an alignment
    predicts; otherwise a table of numbers would match every list of numbers in the benchmark.
    """
    distance = col("position") - col("item_position")
    seeds = (
        excerpts.join(index.where("seed"), "hash")
        .where(col("n_shared") >= col("needed"))
        .withColumn("distance", distance)
    )
    extensions = (
        seeds.select("excerpt", "version", "n_tokens", "distance")
        .distinct()
        .join(index.where(~col("seed")), ["version", "n_tokens"])
        .withColumn("position", col("item_position") + col("distance"))
        .join(excerpts, ["excerpt", "position", "hash"])
    )
    alignment_keys = ["excerpt", "item_id", "version", "n_tokens", "distance"]
    rank = dense_rank().over(
        Window.partitionBy(*alignment_keys).orderBy("literal", "item_position")
    )
    by_run = Window.partitionBy(*alignment_keys, "literal", "run")
    # Each token in a run is either the first token of a window or in the rest of the last window.
    starts_with_fixed = (~is_slot(col("types")[0])).cast("int")
    last_window = F.max(
        struct("item_position", (col("n_fixed") - starts_with_fixed).alias("rest"))
    ).over(by_run)
    return (
        seeds.unionByName(extensions)
        .withColumn("run", col("item_position") - rank)
        .withColumn(
            "fixed_in_run", F.sum(starts_with_fixed).over(by_run) + last_window["rest"]
        )
        .where(col("firm") | (col("fixed_in_run") >= min_fixed_words))
    )


def _leaks(matches: DataFrame, rules: ContaminationRules) -> DataFrame:
    """Aggregate matching windows into one row per excerpt and leaked item."""
    group_keys = [
        "excerpt",
        "reading",
        "item_id",
        "version",
        "n_tokens",
        "tied",
        "needed",
    ]
    is_original_variant = (col("reading") == 0) & ~col("tied")
    covered_positions = sequence(
        "item_position", col("item_position") + size("values") - 1
    )
    substitutions = _slot_substitutions(list(rules.tied_slots))
    counted_positions = (
        when(_is_consistent_substitution(col("slots")), col("covered"))
        .when(_is_consistent_substitution(col("firm_slots")), col("firmly_covered"))
        .when(size("quoted") >= rules.min_quoted, col("quoted"))
    )
    # The collected arrays stay small: an alignment has only a few windows per item token.
    alignments = (
        matches.groupBy(*group_keys, "distance")
        .agg(
            _collect_array_union(substitutions).alias("slots"),
            _collect_array_union(covered_positions).alias("covered"),
            _collect_array_union(when(col("literal"), covered_positions)).alias(
                "quoted"
            ),
            _collect_array_union(when(col("firm"), substitutions)).alias("firm_slots"),
            _collect_array_union(when(col("firm"), covered_positions)).alias(
                "firmly_covered"
            ),
            bool_or(col("found_ties") != joiner_signature(col("values"))).alias(
                "shifted"
            ),
        )
        .withColumn("counted", counted_positions)
        .where(col("counted").isNotNull() & (is_original_variant | col("shifted")))
    )
    is_rewritten = (size("counted") > size("quoted")) | ~_is_consistent_substitution(
        col("firm_slots")
    )
    n_matched = size(_collect_array_union(col("counted")))
    return (
        alignments.groupBy(*group_keys)
        .agg(n_matched.alias("n_matched"), F.max(is_rewritten).alias("rewritten"))
        .where(col("n_matched") >= col("needed"))
        .withColumn("coverage", col("n_matched") / col("n_tokens"))
        .groupBy("excerpt", "item_id")
        .agg(
            F.max(
                struct("coverage", "n_matched", is_original_variant, "rewritten")
            ).alias("best")
        )
        .select(
            "excerpt", "item_id", "best.n_matched", "best.coverage", "best.rewritten"
        )
    )


def _build_item_windows(benchmark: DataFrame, rules: ContaminationRules) -> DataFrame:
    """Build the window index over each item's text variants, in original case and lowercase.

    Each window has a ``literal`` row for its tokens, plus a template row if it contains a slot.
    ``firm`` rows qualify on their own. Every run with enough fixed words contains a ``seed``: a
    ``firm`` row or one that starts with a fixed word. ``needed`` is the number of tokens that must
    match for the item to leak.
    """
    window_width = least("n_tokens", lit(rules.width))
    start = col("item_position") + 1
    is_literal = col("literal")
    n_fixed = col("n_fixed")
    qualifies_alone = is_literal | (n_fixed >= rules.min_fixed_words)
    is_short_item = (col("n_tokens") < rules.min_fixed_words) & (
        length(concat_ws("", "values")) < rules.min_letters
    )
    literal_hash = xxhash64("values", when(is_short_item, _END_OF_TEXT))
    case_variants = explode(array("text", lower("text")))
    return (
        benchmark.select("item_id", col("text").cast("string"))
        .distinct()
        .select(
            "item_id", xxhash64("text").alias("version"), case_variants.alias("text")
        )
        .transform(_with_template)
        .withColumn("n_tokens", size("tokens"))
        .withColumn(
            "refillable", _count_fixed_tokens("template") >= rules.min_fixed_words
        )
        .withColumn(
            "item_position", explode(sequence(lit(0), col("n_tokens") - window_width))
        )
        .select(
            "item_id",
            "version",
            "n_tokens",
            least("n_tokens", lit(rules.min_tokens)).alias("needed"),
            (col("reading") > 0).alias("tied"),
            "refillable",
            "item_position",
            F.slice("template", start, window_width).alias("types"),
            _lowercase_tokens(F.slice("tokens", start, window_width)).alias("values"),
        )
        .where(col("n_tokens") > 0)
        .distinct()
        .withColumn("n_fixed", _count_fixed_tokens("types"))
        .withColumn("literal", explode(lit([True, False])))
        .where(is_literal | (col("refillable") & (n_fixed < size("types"))))
        .withColumns(
            {
                "hash": when(is_literal, literal_hash).otherwise(xxhash64("types")),
                "firm": qualifies_alone,
                "seed": qualifies_alone | ~is_slot(col("types")[0]),
            }
        )
        .drop("refillable")
    )


def _find_candidate_windows(
    documents: DataFrame, hashes: DataFrame, widths: list[int]
) -> DataFrame:
    """Return the document windows that may match one of ``hashes``, with their tokens and types.

    A Bloom filter rejects nearly all other windows during the scan, so texts are never shuffled.
    Each window is probed by its literal hash, by its template hash if that differs, and by its
    whole-text hash if it spans the entire document.
    """
    position = col("position")
    width = col("width")
    literal_hash = col("wording")

    def hash_window(column_name: str) -> Column:
        # Equivalent to hashing the array: xxhash64 hashes elements in sequence and skips nulls.
        window_tokens = (
            when(width > i, get(column_name, position + i)) for i in range(max(widths))
        )
        return xxhash64(*window_tokens)

    start_positions = when(
        size("words") >= width, sequence(lit(0), size("words") - width)
    )
    bloom_index = col("hash").bitwiseAND(FILTER_WORDS - 1)
    bloom_bits = expr(
        " | ".join(f"shiftleft(1L, int((hash >> {n}) & 63))" for n in (40, 46, 52))
    )
    bloom_filter = hashes.groupBy(bloom_index.alias("word")).agg(
        bit_or(bloom_bits).alias("mask")
    )
    window_words, window_types = (
        F.slice(name, position + 1, width) for name in ("words", "template")
    )
    probe_hashes = array(
        literal_hash,
        nullif(col("pattern"), literal_hash),
        when(size("words") == width, xxhash64(window_words, lit(_END_OF_TEXT))),
    )
    return (
        _with_template(documents)
        .select(
            "doc_id",
            "reading",
            "template",
            _lowercase_tokens(col("tokens")).alias("words"),
        )
        .withColumn("width", explode(lit(widths)))
        .withColumn("position", explode(start_positions))
        .withColumns(
            {"wording": hash_window("words"), "pattern": hash_window("template")}
        )
        .withColumn("hash", explode(probe_hashes))
        .join(broadcast(bloom_filter), bloom_index == col("word"))
        .where(col("mask").bitwiseAND(bloom_bits) == bloom_bits)
        .select(
            "doc_id",
            "reading",
            "position",
            "hash",
            window_words.alias("found"),
            window_types.alias("types"),
        )
    )


def _with_template(rows: DataFrame) -> DataFrame:
    """Explode each text into its variants (``reading``) and add ``tokens`` and ``template``."""
    variants = rows.select(
        "*", posexplode(text_variants(col("text"))).alias("reading", "read")
    )
    tokenized = variants.withColumn("tokens", tokenize(col("read")))
    return tokenized.withColumn("template", to_template(col("tokens")))


def _count_fixed_tokens(template: str) -> Column:
    return size(F.filter(template, lambda token: ~is_slot(token)))


def _lowercase_tokens(tokens: Column) -> Column:
    # A lambda would break whole-stage codegen, making every window copy its entire document.
    return split(lower(concat_ws(" ", tokens)), " ")


def _slot_substitutions(tied_slots: list[str]) -> Column:
    """Return the type, item value and document value of each tied slot in a matched template."""
    item_slots = F.filter(
        arrays_zip("types", "values"), lambda token: token["types"].isin(tied_slots)
    )
    substitutions = zip_with(
        item_slots, "found", lambda slot, label: slot.withField("found", label)
    )
    return when(xxhash64("types") == col("found_types"), substitutions)


def _is_consistent_substitution(slots: Column) -> Column:
    """Check that each tied value has one replacement and that no two names share a replacement.

    ``slots`` must already be deduplicated.
    """
    name_slots = F.filter(slots, lambda slot: slot["types"] == NAME)
    original_values = transform(
        slots, lambda slot: concat(slot["types"], slot["values"])
    )
    return _all_distinct(original_values) & _all_distinct(name_slots["found"])


def _all_distinct(values: Column) -> Column:
    return size(array_distinct(values)) == size(values)


def _collect_array_union(arrays: Column) -> Column:
    return array_distinct(flatten(collect_set(arrays)))
