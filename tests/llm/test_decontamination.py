"""Decontamination tests. All questions are synthetic and do not come from any benchmark."""

import random
import re
from collections import defaultdict
from itertools import pairwise, product

import pytest
from pyspark.sql.functions import col

from martkit.llm import decontamination
from martkit.llm.corpus import read_corpus_table
from martkit.llm.decontamination import (
    drop_contaminated,
    find_benchmark_leaks,
    flag_contaminated,
)
from martkit.llm.queries import benchmark_contamination
from martkit.llm.templates import NAME, NUMBER, WORD_JOINER, UNIT, to_template, tokenize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    make_df,
    random_words,
    random_text,
)
from tests.support import collect_rows

BENCHMARK_SCHEMA = "item_id long, text string"


def make_question(
    walker="Maria", rider="Tom", again="Maria", x="12", y="12", unit="km", other="km"
):
    return (
        f"{walker} walks {x} {unit} to the market, while {rider} rides {y} {other} to the harbour. "
        f"How much farther than her friend does {again} travel on the way home?"
    )


def reference_windows(text):
    """Yield each window's position, key, token types and values; the only units are km and kg."""
    tokens, token_types = text.split(), []
    for prev_token, token in pairwise(["", *tokens]):
        is_unit = token in ("km", "kg") and prev_token.isdigit()
        slot_checks = {NAME: token.istitle(), NUMBER: token.isdigit(), UNIT: is_unit}
        token_types.append(
            next((slot for slot, applies in slot_checks.items() if applies), token)
        )
    for pos in range(len(tokens) - 7):
        types = tuple(token_types[pos : pos + 8])
        values = tuple(map(str.lower, tokens[pos : pos + 8]))
        is_distinctive = (
            sum(token_type not in (NAME, NUMBER, UNIT) for token_type in types) >= 4
        )
        yield pos, types if is_distinctive else values, types, values


def reference_is_consistent(slots):
    item_slots = [
        (slot_type, item_value)
        for slot_type, item_value, _ in slots
        if slot_type != NUMBER
    ]
    doc_names = [doc_value for slot_type, _, doc_value in slots if slot_type == NAME]
    return len(set(item_slots)) == len(item_slots) and len(set(doc_names)) == len(
        doc_names
    )


def reference_runs(text, item_windows):
    """Return the slots, positions and inner tokens of distinctive runs of matching types, by offset."""
    matches_by_offset = defaultdict(dict)
    runs = defaultdict(lambda: (set(), set(), set()))
    for (doc_pos, _, doc_types, doc_values), (
        item_pos,
        _,
        item_types,
        item_values,
    ) in product(reference_windows(text), item_windows):
        if doc_types == item_types:
            matches_by_offset[doc_pos - item_pos][item_pos] = dict(
                enumerate(zip(item_types, item_values, doc_values), item_pos)
            )
    for offset, windows in matches_by_offset.items():
        tokens = {}
        for item_pos in sorted(windows):
            tokens = (tokens if item_pos - 1 in windows else {}) | windows[item_pos]
            slots = [token for token in tokens.values() if token[0].startswith("<")]
            if len(tokens) - len(slots) >= 4:
                runs[offset][0].update(slots)
                runs[offset][1].update(tokens)
                runs[offset][2].update(list(tokens.values())[:-1])
    return runs


def reference_leak(text, item_windows, is_original):
    """Return the matched token count and whether any slot changed, comparing all window pairs."""
    alignments = defaultdict(lambda: (set(), set(), set()))
    for (doc_pos, doc_key, doc_types, doc_values), (
        item_pos,
        item_key,
        item_types,
        item_values,
    ) in product(reference_windows(text), item_windows):
        if doc_key == item_key or item_values == doc_values:
            slots, covered, verbatim = alignments[doc_pos - item_pos]
            aligned_tokens = (
                zip(item_types, item_values, doc_values)
                if doc_types == item_types
                else ()
            )
            slots.update(token for token in aligned_tokens if token[0].startswith("<"))
            covered.update(range(item_pos, item_pos + 8))
            verbatim.update(
                range(item_pos, item_pos + 8) if item_values == doc_values else ()
            )
    matched = set()
    rewritten = False
    runs = reference_runs(text, item_windows)
    for offset in {*alignments, *runs}:
        slots, covered, verbatim = alignments[offset]
        run_slots, run_covered, inner_tokens = runs[offset]
        if not is_original and all(
            item_value.count(WORD_JOINER) == doc_value.count(WORD_JOINER)
            for _, item_value, doc_value in inner_tokens
        ):
            continue
        if reference_is_consistent(slots | run_slots):
            slots, covered = slots | run_slots, covered | run_covered
        is_consistent = reference_is_consistent(slots)
        if is_consistent or len(verbatim) >= 20:
            matched |= covered if is_consistent else verbatim
            rewritten |= any(
                item_value != doc_value for _, item_value, doc_value in slots
            )
    return len(matched), rewritten


def reference_best_leak(text, item):
    """Return the ``reference_leak`` with the highest item coverage, also trying adjacent names merged."""

    def get_variants(raw_text):
        return {
            raw_text,
            re.sub(r"([A-Z]\w+) (?=[A-Z])", rf"\1{WORD_JOINER}", raw_text),
        }

    leaks = []
    for doc_variant, item_variant in product(get_variants(text), get_variants(item)):
        windows = [
            *reference_windows(item_variant),
            *reference_windows(item.lower() if item_variant == item else ""),
        ]
        is_original = (doc_variant, item_variant) == (text, item)
        n_matched, rewritten = reference_leak(doc_variant, windows, is_original)
        if n_matched >= 13:
            leaks.append(
                (
                    n_matched / len(item_variant.split()),
                    n_matched,
                    is_original,
                    rewritten,
                )
            )
    return max(leaks, default=None)


def test_numbers_units_and_names_become_slots(spark):
    texts = [
        "If José pays $1,200.50 for Three kg, 5km of NASA feet cost 7%. Ann Lee's in.",
        None,
    ]
    tokens = tokenize(col("text"))
    result = collect_by_id(
        make_corpus(spark, texts).withColumn("template", to_template(tokens))
    )
    assert " ".join(result[0]["template"]) == (
        "if <name> pays <unit> <number> for <number> <unit> <number> <unit> of nasa feet cost "
        "<number> <unit> <name> <name> s in"
    )


@pytest.mark.parametrize("filter_words", [1, 1024])
def test_rewritten_questions_match_only_with_consistent_slots(
    spark, many_partitions, monkeypatch, filter_words
):
    monkeypatch.setattr(decontamination, "FILTER_WORDS", filter_words)
    texts = [
        f"{random_text(5000, 'before')} {make_question()} {random_text(20, 'after')}",
        make_question().upper().replace(" ", "\n"),
        make_question("Li", "Óscar", "Li", "3.5", "forty", "miles", "miles"),
        f"{make_question('Ann', 'Bo', 'Ann')} {make_question('Cy', 'Di', 'Cy')}",
        make_question("Ann", "Bo", "Eve"),
        make_question("Ann", "Ann", "Ann"),
        make_question(unit="miles", other="hours"),
        "Maria walks 12 km to the market, while nobody else does anything at all.",
        *EDGE_CASE_TEXTS,
    ]
    items = [
        (7, make_question()),
        (7, make_question()),
        (8, None),
        (9, ""),
        (10, "1 2 3 4 5 6 7 8 9"),
    ]
    leaks = find_benchmark_leaks(
        make_corpus(spark, texts), make_df(spark, items, BENCHMARK_SCHEMA)
    )
    assert collect_rows(leaks) == [(n, 7, 28, 1.0, n >= 2) for n in range(4)]


def test_detects_copy_with_one_misspelled_name(spark):
    long_item = f"Maria {random_text(60, 'first')} Maria {random_text(60, 'second')}"
    texts = [
        make_question(again="Marla"),
        long_item.replace(" Maria ", " Marla "),
        make_question("Ann", "Bo", "Eve"),
    ]
    benchmark = make_df(spark, [(1, make_question()), (2, long_item)], BENCHMARK_SCHEMA)
    leaks = find_benchmark_leaks(make_corpus(spark, texts), benchmark)
    assert collect_rows(leaks) == [
        (0, 1, 22, 22 / 28, True),
        (1, 2, 121, 121 / 122, True),
    ]
    strict_leaks = find_benchmark_leaks(
        make_corpus(spark, texts), benchmark, min_quoted=23
    )
    assert collect_rows(strict_leaks, "doc_id") == [(1,)]


def test_tied_slots_can_require_consistent_numbers(spark):
    leaks = find_benchmark_leaks(
        make_corpus(spark, [make_question(x="5", y="5"), make_question(x="5", y="6")]),
        make_df(spark, [(1, make_question())], BENCHMARK_SCHEMA),
        tied_slots=[NAME, UNIT, NUMBER],
    )
    assert collect_rows(leaks, "doc_id") == [(0,)]


def test_handles_excerpts_short_items_and_null_item_ids(spark):
    long_item = random_words(40, "long")
    short_item = random_words(5, "short")
    excerpts = [
        long_item[10:23],
        long_item[10:22],
        [*long_item[:9], "inserted", *long_item[9:18]],
        short_item,
        short_item[:4],
    ]
    texts = [" ".join(excerpt) for excerpt in excerpts] + [
        " ".join(long_item + short_item)
    ]
    benchmark = make_df(
        spark,
        [(1, " ".join(long_item)), (None, " ".join(short_item))],
        BENCHMARK_SCHEMA,
    )
    flags = flag_contaminated(make_corpus(spark, texts), benchmark)
    assert collect_rows(
        flags, "doc_id", "contaminated", "n_items", "item_id", "coverage"
    ) == [
        (0, True, 1, 1, 13 / 40),
        (1, False, 0, None, 0),
        (2, True, 1, 1, 18 / 40),
        (3, True, 1, None, 1),
        (4, False, 0, None, 0),
        (5, True, 2, 1, 1),
    ]


def test_items_with_too_few_fixed_words_match_only_verbatim(spark):
    items = [
        (1, "What is 12 + 34 * 56 - 78?"),
        (2, "Red Green Blue Amber Violet Umber"),
    ]
    texts = [
        "So what is 12+34*56-78",
        "What is 1 + 2 * 3 - 4?",
        items[1][1],
        "Aa Bb Cc Dd Ee Ff",
    ]
    leaks = find_benchmark_leaks(
        make_corpus(spark, texts), make_df(spark, items, BENCHMARK_SCHEMA)
    )
    assert collect_rows(leaks, "doc_id", "item_id") == [(0, 1), (2, 2)]


def test_slot_heavy_questions_match_with_substituted_values(spark, many_partitions):
    items = [
        "Tom walks 5 km in 2 hours. What is his speed?",
        "Tom has $5, Ann has $7 and Bob has $9. How much in total?",
        "Ann buys 1 kg, 2 kg, 3 kg, sells 4 kg, 5 kg, eats 6 kg, 7 kg, keeps 8 kg.",
    ]
    texts = [
        "Tom walks 6 km in 3 hours. What is his speed?",
        "Tom has $6, Ann has $8 and Bob has $1. How much in total?",
        "Eve buys 9 lb, 8 lb, 7 lb, sells 6 lb, 5 lb, eats 4 lb, 3 lb, keeps 2 lb.",
        "Tom has $6, Tom has $8 and Bob has $1. How much in total?",
        "Tom swims 6 km in 3 hours. What is his speed?",
        "Eve buys 9 lb, 8 lb, 7 lb, sells 6 lb, 5 lb, eats 4 lb, 3 lb.",
    ]
    texts = [
        f"{random_text(n, 'before')} {text} {random_text(9, 'after')}"
        for n, text in enumerate(texts)
    ]
    leaks = find_benchmark_leaks(
        make_corpus(spark, texts), make_df(spark, enumerate(items), BENCHMARK_SCHEMA)
    )
    assert collect_rows(leaks) == [
        (0, 0, 11, 1.0, True),
        (1, 1, 17, 1.0, True),
        (2, 2, 21, 1.0, True),
    ]


def test_match_extends_over_slot_list_and_falls_back_if_inconsistent(spark):
    def make_list_text(start, names):
        return f"{random_text(14, 'task')} {' '.join(map(str, range(start, start + 30)))} {names}"

    texts = [
        make_list_text(100, "Cy Di"),
        make_list_text(100, "Cy Cy"),
        " ".join(map(str, range(100, 999))),
    ]
    benchmark = make_df(spark, [(None, make_list_text(0, "Ann Bo"))], BENCHMARK_SCHEMA)
    leaks = find_benchmark_leaks(make_corpus(spark, texts), benchmark)
    assert collect_rows(leaks, "doc_id", "n_matched") == [(0, 46), (1, 18)]


@pytest.mark.parametrize("fixed", [6, 2])
def test_random_rewrites_match_brute_force_reference(spark, many_partitions, fixed):
    rng = random.Random(6)
    slot_values = [["Ann", "Bo", "Cy"], ["1", "2", "3"], ["4 km", "4 kg", "5 km"]]
    prefix = [[word] for word in random_words(10, "opening")]
    templates = [
        [rng.choice([*slot_values, *[[word]] * fixed]) for word in random_words(24, n)]
        for n in range(3)
    ]

    def fill_random_template():
        return " ".join(map(rng.choice, prefix + rng.choice(templates)))

    def make_passage():
        text = rng.choice([fill_random_template(), rng.choice(items)])
        text = rng.choice([text, text, text.lower(), text.replace("Ann", "Di", 1)])
        return " ".join(
            text.split()[rng.choice([0, 0, 6, 14]) : rng.choice([22, 99, 99])]
        )

    items = [fill_random_template() for _ in range(9)]
    texts = [
        " ".join(make_passage() for _ in range(rng.randint(1, 2))) for _ in range(200)
    ]
    expected = []
    for (doc_id, text), (item_id, item) in product(enumerate(texts), enumerate(items)):
        if leak := reference_best_leak(text, item):
            coverage, n_matched, _, rewritten = leak
            expected.append((doc_id, item_id, n_matched, coverage, rewritten))
    leaks = find_benchmark_leaks(
        make_corpus(spark, texts), make_df(spark, enumerate(items), BENCHMARK_SCHEMA)
    )
    assert {row[-1] for row in expected} == {False, True} and collect_rows(
        leaks
    ) == expected


def test_template_shared_by_many_items_is_aligned_once_across_documents(
    spark, many_partitions, monkeypatch
):
    excerpt_counts = []
    original_leaks = decontamination._leaks

    def spy_leaks(matches, rules):
        excerpt_counts.append(matches.select("excerpt").distinct().count())
        return original_leaks(matches, rules)

    monkeypatch.setattr(decontamination, "_leaks", spy_leaks)
    benchmark = make_df(
        spark, [(n, make_question(x=n)) for n in range(1000)], BENCHMARK_SCHEMA
    )
    texts = [
        f"{random_text(n % 7, n)} {make_question(x=5000 + n)} {random_text(9, -n)}"
        for n in range(3000)
    ]
    texts += [make_question(x=999), random_text(40, "clean")]
    flags = flag_contaminated(make_corpus(spark, texts), benchmark)
    assert excerpt_counts == [2]
    assert {
        doc_id: tuple(row.values())[1:] for doc_id, row in collect_by_id(flags).items()
    } == {
        **dict.fromkeys(range(3000), (True, 1000, 999, 1.0, True)),
        3000: (True, 1000, 999, 1.0, False),
        3001: (False, 0, None, 0.0, False),
    }


def get_contamination_flags(spark, texts, items):
    benchmark = make_df(spark, enumerate(items), BENCHMARK_SCHEMA)
    source = {"documents": make_corpus(spark, texts), "benchmark": benchmark}
    flags = collect_by_id(benchmark_contamination(spark, source))
    return [
        (flags[doc_id]["item_id"], flags[doc_id]["rewritten"])
        for doc_id in range(len(texts))
    ]


def test_handles_unspaced_scripts_title_case_and_multiword_slots(spark):
    english_template = "{} walks {} km in 2 hours. What is his speed?"
    chinese_template = "小明有{}个苹果，吃了两个，还剩几个？"
    items = [
        english_template.format("Tom", 5),
        chinese_template.format(7),
        make_question("Ana María", again="Ana María"),
    ]
    cases = {
        f"今天的题目是{chinese_template.format(7)}请回答": (1, False),
        chinese_template.format(12): (1, True),
        "小明有7个苹果，都很好吃。": (None, False),
        items[0].title(): (0, False),
        items[2].title(): (2, False),
        items[2]: (2, False),
        make_question(): (2, True),
        english_template.format("Tom", "twenty-five"): (0, True),
        english_template.format("Mary Ann Lee", "One hundred and six"): (0, True),
        english_template.format("Jean-Luc", "2.5 million"): (0, True),
        english_template.format("Tom", "five and six"): (None, False),
    }
    texts = [
        f"{random_text(9, 'before')}. {text} {random_text(9, 'after')}"
        for text in cases
    ]
    assert get_contamination_flags(spark, texts, items) == list(cases.values())


def test_detects_very_short_items(spark):
    items = ["Define photosynthesis.", "Yes", "?!"]
    texts = ["Now define photosynthesis, please", " YES! ", "Yes, I can", "?!", ""]
    assert [item_id for item_id, _ in get_contamination_flags(spark, texts, items)] == [
        0,
        1,
        None,
        None,
        None,
    ]


@pytest.mark.parametrize("n_fixed, other_names", [(10, False), (10, True), (14, True)])
def test_join_size_scales_linearly_when_documents_and_items_share_a_prefix(
    spark, monkeypatch, n_fixed, other_names
):
    join_sizes = []
    original_leaks = decontamination._leaks

    def spy_leaks(matches, rules):
        join_sizes.append(matches.count())
        return original_leaks(matches, rules)

    def make_prefixed_texts(names, seed):
        return [
            f"{name.title()} {random_text(n_fixed, 0)} {random_text(9, seed + name)}"
            for name in names
        ]

    monkeypatch.setattr(decontamination, "_leaks", spy_leaks)
    for n in 100, 200:
        items = make_prefixed_texts(random_words(n, "names"), "item")
        texts = make_prefixed_texts(random_words(5 * n, other_names or "names"), "text")
        flags = get_contamination_flags(spark, [items[7], *texts], items)
        assert flags[0] == (7, False)
        assert {item_id is not None for item_id, _ in flags[1:]} == {n_fixed >= 12}
    assert join_sizes[1] <= 2 * join_sizes[0]


def test_empty_benchmark_drops_no_documents(spark):
    clean_df = drop_contaminated(
        make_corpus(spark, EDGE_CASE_TEXTS), make_df(spark, [], BENCHMARK_SCHEMA)
    )
    assert clean_df.count() == len(EDGE_CASE_TEXTS)


def test_flags_exactly_the_documents_containing_an_item(spark, medium):
    items = [
        row["text"] for row in read_corpus_table(spark, medium, "benchmark").collect()
    ]
    documents = collect_by_id(read_corpus_table(spark, medium, "documents"))
    expected_ids = {
        doc_id
        for doc_id, row in documents.items()
        if any(item in row["text"] for item in items)
    }
    flags = collect_by_id(benchmark_contamination(spark, medium))
    assert (
        expected_ids
        and {doc_id for doc_id in documents if flags[doc_id]["contaminated"]}
        == expected_ids
    )
