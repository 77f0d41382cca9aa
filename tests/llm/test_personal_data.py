"""All addresses, numbers and names in these tests are synthetic."""

import re
from collections import defaultdict
from hashlib import sha256
from itertools import product
from math import log
from random import Random

import pytest

from blocktime.llm import jobs, personal_data
from blocktime.llm.personal_data import ENTITY_TYPES, EntityType, Sanitiser
from blocktime.operators.joins import total_bytes
from blocktime.session import BROADCAST_BYTES
from tests.helpers import measured_work, get_query_plan
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, make_documents_df

ENTITIES_ONLY = Sanitiser(max_disclosure=2)
FRAGMENTS = (
    *"a Z . - + @ % _ ( ) 0 7 25 255 256 007 é 😀 .example.org 10.0.0.1".split(),
    *(
        " ",
        "\n",
        "4111 1111 1111 1111",
        "4111-1111-1111-1112",
        "+1 (202) 555-0143",
        "kim@example",
    ),
)


def collect_entity_spans(docs) -> dict[int, list[tuple]]:
    return {
        doc_id: [span[:3] for span in spans if span.kind in brute_force.ENTITY_PATTERNS]
        for doc_id, spans in collect_by_id(Sanitiser().find(docs), "spans").items()
    }


def test_job_reports_entity_counts_and_span_hashes(spark, medium_source, sample_docs):
    rows = jobs.personal_data_spans(spark, medium_source).collect()
    assert sorted(row.doc_id for row in rows) == sorted(sample_docs.index)
    for row in rows:
        spans = brute_force.find_entity_spans(sample_docs.text[row.doc_id])
        span_strings = [":".join(map(str, span)) for span in spans]
        kinds = [kind for kind, _, _ in spans]
        assert row[1:5] == tuple(map(kinds.count, brute_force.ENTITY_PATTERNS))
        assert row.base_sha256 == sha256(",".join(span_strings).encode()).hexdigest()
        assert [
            span for span in row.spans.split(",") if span in span_strings
        ] == span_strings
        assert spans or row.spans == ""
    assert any(personal_data.GENERALISED in row.spans for row in rows)


def test_entity_spans_match_brute_force(spark):
    rng = Random(1)
    texts = {
        n: "".join(rng.choices(FRAGMENTS, k=rng.randrange(30))) for n in range(3000)
    }
    texts[-1] = "a@b.c_d@e.f 1.2.3.4.5.6.7.8 1.2.3.0000000000004 1.2.3.99999999999"
    texts[-2] = "1 " * 50_000 + "x@" + "a." * 50_000
    expected = {
        doc_id: brute_force.find_entity_spans(text) for doc_id, text in texts.items()
    }
    assert {span[0] for spans in expected.values() for span in spans} == set(
        brute_force.ENTITY_PATTERNS
    )
    assert collect_entity_spans(make_documents_df(spark, texts)) == expected


def test_edge_case_rows_are_unchanged(odd_docs):
    assert collect_entity_spans(odd_docs) == {doc_id: [] for doc_id in EDGE_CASE_TEXTS}
    sanitised = Sanitiser().sanitise(odd_docs)
    assert sanitised.dtypes == odd_docs.dtypes
    assert collect_by_id(sanitised, "text") == EDGE_CASE_TEXTS


def test_empty_table(no_docs):
    assert collect_entity_spans(no_docs) == {}


def test_overlapping_entities_are_all_replaced(spark):
    texts = {
        1: "\ufeff😀 kim@example.org,\ufeffé 10.0.0.1\ufeff",
        2: "4111111111111111@10.0.0.1.example.org or +1 (202) 555-0143.",
    }
    assert collect_by_id(
        ENTITIES_ONLY.sanitise(make_documents_df(spark, texts)), "text"
    ) == {
        1: "\ufeff😀 [EMAIL],\ufeffé [IP]\ufeff",
        2: "[EMAIL][CARD][IP] or [PHONE].",
    }


def test_entities_adjacent_to_numbers_are_redacted(spark):
    cases = {
        "4111111111111111 5500000000000004": "[NUMBER] [NUMBER]",
        "4111 1111 1111 1111 12/29": "[NUMBER] 12/29",
        "in 2024 4111111111111111": "in 2024 [NUMBER]",
        "+1 (202) 555-0143 192.168.10.20": "[NUMBER] [IP]",
        "+1 (202) 555-0143 4111111111111111": "[NUMBER] [NUMBER]",
        "4111111111111111 or +1 (202) 555-0143": "[CARD] or [PHONE]",
    }
    non_pii_texts = [
        "4111111111111112 4111111111111113",
        "4111111111111111" * 2,
        "+1 202 555",
    ]
    docs = make_documents_df(spark, enumerate([*cases, *non_pii_texts]))
    expected = dict(enumerate([*cases.values(), *non_pii_texts]))
    assert collect_by_id(ENTITIES_ONLY.sanitise(docs), "text") == expected


def test_terms_are_kept_generalised_or_removed_by_disclosure_threshold(
    spark, configure
):
    # The address appears in 2 of 32 documents (4 bits of information content).
    # "ward" appears in 4 of the 32 and discloses 3 of those bits.
    texts = {n: f"the marker is near the gate {n}" for n in range(28)}
    texts |= {28: "the ward", 29: "a ward"}
    texts |= {n: f"the Marlowe ward: kim@example.org, Quux{'!' * n}" for n in (30, 31)}
    docs = make_documents_df(spark, texts)
    configure(BROADCAST_BYTES.name, 0)

    def get_changed_texts(**settings) -> set[str]:
        actual = collect_by_id(Sanitiser(**settings).sanitise(docs), "text")
        return {
            text.rstrip("!") for doc_id, text in actual.items() if text != texts[doc_id]
        }

    assert get_changed_texts(max_disclosure=0.76) == {
        "the Mar* ward: [EMAIL], [REMOVED]"
    }
    assert get_changed_texts(max_disclosure=0.74) == {
        "the Mar* [REMOVED]: [EMAIL], [REMOVED]"
    }
    assert get_changed_texts() == {"the Mar* ward: [EMAIL], [REMOVED]"}
    assert get_changed_texts(min_texts=3) == {"the Marlowe ward: [EMAIL], Quux"}


def test_disclosing_term_is_sanitised_throughout_document(spark):
    filler = " 😀 and the" * 20_000
    texts = {n: f"the marker and the marlowean gate {n}" for n in range(30)}
    texts[30] = (
        f"MARLOWE{filler} Marlowe, marlowe@example.org, Quux{filler} (quux) marlowes marlowe"
    )
    texts[30] += " marlowean"
    # The term is retained in this document, which has no entity to disclose.
    texts[31] = "Marlowe"
    actual = collect_by_id(
        Sanitiser(max_disclosure=0.75).sanitise(make_documents_df(spark, texts)), "text"
    )
    expected = "MAR*~ Mar*, [EMAIL], [REMOVED]~ ([REMOVED]) mar* mar* marlowean"
    assert actual.pop(30).replace(filler, "~") == expected
    assert actual == {doc_id: text for doc_id, text in texts.items() if doc_id != 30}


def sanitise_with_filler_docs(spark, texts: list[str]) -> list[str]:
    """Sanitise ``texts`` alongside 200 PII-free documents. ``~`` marks a long filler passage."""
    filler = " and the" * 100 + " "
    filler_docs = ["dear all and the marker 4110 x41a"] * 200
    docs = make_documents_df(
        spark, enumerate([text.replace("~", filler) for text in texts] + filler_docs)
    )
    sanitised = collect_by_id(Sanitiser().sanitise(docs), "text")
    return [sanitised[doc_id].replace(filler, "~") for doc_id in range(len(texts))]


def test_terms_are_sanitised_regardless_of_distance_from_entity(spark):
    cases = {
        # The term never occurs near the address.
        "Marlowe~kim@example.org": "Mar*~[EMAIL]",
        # Nearby occurrences alone are too few to reach the disclosure threshold.
        "Quux lee@example.org": "[REMOVED] [EMAIL]",
        "Quux~lee@example.org": "[REMOVED]~[EMAIL]",
        "lee@example.org~Quux": "[EMAIL]~[REMOVED]",
        # The term occurs near the address in all but one of its documents.
        "Zorb sam@example.org": "[REMOVED] [EMAIL]",
        "sam@example.org Zorb": "[EMAIL] [REMOVED]",
        "dear Zorb~sam@example.org": "dear [REMOVED]~[EMAIL]",
    }
    assert sanitise_with_filler_docs(spark, list(cases)) == list(cases.values())


def test_stems_do_not_leak_entity_fragments(spark):
    texts = ["4111111111111111x", "x4111111111111111"]
    assert sanitise_with_filler_docs(spark, texts) == [
        "[CARD][REMOVED]",
        "[REMOVED][CARD]",
    ]


@pytest.mark.parametrize(
    "sizes", [{}, {"COMMON_FORM_BYTES": 1000, "SIEVE_SIZE": 2, "PASSAGE_LENGTH": 5}]
)
def test_disclosing_terms_match_reference_pmi_formula(spark, monkeypatch, sizes):
    for name, size in sizes.items():
        monkeypatch.setattr(personal_data, name, size)
    rng, texts = Random(2), {}
    for doc_id in range(300):
        topic = int(rng.expovariate(0.1))
        words = [
            f"w{topic + rng.randrange(2)}{'x' * rng.randrange(4)}" for _ in range(6)
        ]
        words += [f"m{topic + n}@example.org" for n in range(rng.randrange(3))] + [
            "the"
        ] * 60
        texts[doc_id] = " ".join(rng.sample(words, len(words)))
    docs_by_form = defaultdict(set)
    docs_by_entity = defaultdict(set)
    for doc_id, text in texts.items():
        for term in re.findall(r"\w+", text):
            for form in (term, f"{term[:3]}*" if len(term) > 3 else term):
                docs_by_form[form].add(doc_id)
        for _, start, end in brute_force.find_entity_spans(text):
            docs_by_entity[text[start:end]].add(doc_id)

    def discloses_entity(form: str, doc_id: int) -> bool:
        return any(
            log(
                len(texts)
                * len(docs & docs_by_form[form])
                / len(docs)
                / len(docs_by_form[form])
            )
            >= 0.7 * log(len(texts) / len(docs))
            for docs in docs_by_entity.values()
            if doc_id in docs
        )

    expected = {
        (doc_id, "removed" if is_removed else "generalised", *word.span())
        for doc_id, text in texts.items()
        for word in re.finditer(r"\S+", text)
        if "@" not in word[0] and discloses_entity(word[0], doc_id)
        for is_removed in [
            len(word[0]) <= 3 or discloses_entity(f"{word[0][:3]}*", doc_id)
        ]
    }
    assert {span[1] for span in expected} == {"removed", "generalised"}
    actual = collect_by_id(
        Sanitiser(max_disclosure=0.7).find(make_documents_df(spark, texts)), "spans"
    )
    assert {
        (n, *span[:3]) for n in actual for span in actual[n] if span.kind != "email"
    } == expected


def test_common_words_are_not_shuffled_per_document(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    common_words = " ".join(map("".join, product("abcdefghij", repeat=3)))
    texts = {n: f"{common_words} z{n} 10.0.0.{n}" for n in range(100)}
    with measured_work(spark) as metrics:
        actual = collect_by_id(
            Sanitiser().sanitise(make_documents_df(spark, texts)), "text"
        )
    assert set(actual.values()) == {f"{common_words} [REMOVED] [IP]"}
    assert 0 < metrics.rows_shuffled < 100 * 1000 / 5


def test_offsets_are_shuffled_only_for_candidate_terms(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    text = "".join(f"W{n}𠀀" + " 😀\r\n\0,\u2028"[n % 7] for n in range(20_000))
    terms = spark.range(0, 20_000, 100).selectExpr(
        "1L AS doc_id", "'w' || id || '𠀀' AS term"
    )
    with measured_work(spark) as metrics:
        actual = personal_data._find_term_occurrences(
            make_documents_df(spark, {1: text}), terms
        ).collect()
    expected = [(*word.span(), word[0]) for word in re.finditer(r"\w+", text)][::100]
    assert sorted((row.start, row.end, row.word) for row in actual) == expected
    assert 0 < metrics.rows_shuffled < 2000


def test_common_forms_broadcast_size_is_bounded(spark, monkeypatch):
    monkeypatch.setattr(personal_data, "COMMON_FORM_BYTES", 4000)
    for vocab_size in (50, 5000, 500_000):
        counts = spark.range(1, vocab_size).selectExpr(
            "'w' || id AS form", f"{vocab_size} DIV id AS with_form"
        )
        common_forms = personal_data._filter_common_forms(counts)
        assert 0 < common_forms.agg(total_bytes(common_forms)).first()[0] <= 4000


def test_edge_case_rows_mixed_with_pii_documents(spark):
    rows = [(n, "dear all") for n in range(10, 50)] + [
        (1, None),
        (2, ""),
        (3, " " * 3000),
    ]
    # Null-id rows and texts dropped when deduplicating by id must not inflate document frequency.
    extra_rows = [(None, "Quux Zorb 10.0.0.1"), (None, None), (10, "Quux"), (4, None)]
    extra_rows += [(4, "dear Quux 10.0.0.1")] * 2 + [(5, f"10.0.0.2{'!' * 3000}Zorb")]
    actual = collect_by_id(
        Sanitiser().sanitise(make_documents_df(spark, rows + extra_rows)), "text"
    )
    assert actual == dict(rows) | {
        4: "dear [REMOVED] [IP]",
        5: f"[IP]{'!' * 3000}[REMOVED]",
    }


def test_custom_entity_types_are_redacted(spark):
    texts = {1: "takes zorbitol for moonpox", 2: "takes tea for breakfast"}
    sanitiser = Sanitiser([*ENTITY_TYPES, EntityType("illness", r"\bmoonpox\b")])
    actual = collect_by_id(sanitiser.sanitise(make_documents_df(spark, texts)), "text")
    assert actual == {1: "takes [REMOVED] for [ILLNESS]", 2: texts[2]}


def test_query_plans_contain_no_python_udfs(spark, monkeypatch):
    captured_dfs = []
    original_settle = personal_data.settle
    monkeypatch.setattr(
        personal_data,
        "settle",
        lambda df: captured_dfs.append(df) or original_settle(df),
    )
    captured_dfs.append(
        Sanitiser().sanitise(
            make_documents_df(spark, {1: "ask kim@example.org", 2: "no"})
        )
    )
    assert not any(
        node in get_query_plan(df)
        for df in captured_dfs
        for node in ("Python", "MapInArrow")
    )
