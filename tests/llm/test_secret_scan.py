"""Tests for secret scanning. All credentials are synthetic, and most are randomly generated."""

import hashlib
import math
import string
from random import Random

import pytest

from quarterbook.llm.automata import infer_automaton
from quarterbook.llm.jobs import document_secrets
from quarterbook.llm.secret_scan import scan_secrets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_doc_rows,
    generate_text,
    write_corpus,
)
from tests.support.compare import assert_same_rows


def prefixed_key(random):
    return "demo_" + "".join(random.choices(string.ascii_letters + string.digits, k=24))


def grouped_key(random):
    return "-".join(
        "".join(random.choices(string.ascii_uppercase, k=4)) for _ in range(5)
    )


def test_state_merging_preserves_prefix_and_generalizes_random_suffix():
    rng = Random(1)
    automaton = infer_automaton(prefixed_key(rng).encode() for _ in range(400))
    assert len(automaton.successors) <= 10
    assert all(
        sum(map(math.exp, row)) == pytest.approx(1)
        for row in automaton.log_probabilities
    )
    unseen_key = prefixed_key(rng).encode()
    assert automaton.log_likelihood(unseen_key) == pytest.approx(
        -24 * math.log(62), abs=6
    )
    assert (
        automaton.log_likelihood(b"mode" + unseen_key[4:])
        < automaton.log_likelihood(unseen_key) - 20
    )


def test_detects_unseen_keys_of_labelled_formats_and_ignores_long_words(spark):
    rng = Random(2)
    key_generators = {"prefixed": prefixed_key, "grouped": grouped_key}
    training_keys = [
        (name, generate_key(rng))
        for name, generate_key in key_generators.items()
        for _ in range(300)
    ]
    training_keys += [(None, "x"), ("grouped", None), ("grouped", "é")]
    unseen_keys = [
        (name, generate_key(rng))
        for name, generate_key in key_generators.items()
        for _ in range(10)
    ]
    texts = [f"é😀 {key}, {generate_text(rng, 5)}" for _, key in unseen_keys]
    texts += [
        generate_text(rng, 8).replace(" ", rng.choice(["", "-", "_"]))
        for _ in range(300)
    ]
    credentials = spark.createDataFrame(training_keys, "format string, value string")
    result = scan_secrets(documents(spark, make_doc_rows(texts)), credentials)
    expected = [
        (n, "inferred", 3, 3 + len(key), name)
        for n, (name, key) in enumerate(unseen_keys)
    ]
    assert_same_rows(
        result.selectExpr("doc_id", "inline(findings)").drop("score"), expected
    )


def random_alphanumeric(random, length):
    return "".join(random.choices(string.ascii_letters + string.digits, k=length))


@pytest.mark.parametrize(
    "template, length",
    [("pin_{}", 8), ("v2.{}.{}==", 10), ("ex!{}:{}", 9), ("big_{}", 400)],
)
def test_spans_cover_whole_key_and_exclude_surrounding_punctuation(
    spark, template, length
):
    rng = Random(4)
    keys = [
        template.format(
            random_alphanumeric(rng, length), random_alphanumeric(rng, length)
        )
        for _ in range(304)
    ]
    contexts = [("use ", " now"), ("it is ", "."), ("see.", "...then"), ("id=", "")]
    texts = [prefix + key + suffix for (prefix, suffix), key in zip(contexts, keys)]
    texts += [
        generate_text(rng, 8).replace(" ", rng.choice([" ", ".", ". ", "=", ":"]))
        for _ in range(300)
    ]
    credentials = spark.createDataFrame(
        [("key", key) for key in keys[4:]], "format string, value string"
    )
    result = scan_secrets(documents(spark, make_doc_rows(texts)), credentials)
    expected = [
        (n, "inferred", len(prefix), len(prefix + keys[n]), "key")
        for n, (prefix, _) in enumerate(contexts)
    ]
    assert_same_rows(
        result.selectExpr("doc_id", "inline(findings)").drop("score"), expected
    )


def test_infers_format_from_short_dotted_assignment_values(spark):
    rng = Random(5)
    texts = [
        f"{generate_text(rng, 6)} token=tk.{random_alphanumeric(rng, 8)}"
        for _ in range(200)
    ]
    (finding,) = (
        scan_secrets(documents(spark, make_doc_rows(["try tk.Q7xZ2mW9.", *texts])))
        .where("doc_id = 0")
        .first()[1]
    )
    assert finding[:4] == ("inferred", 4, 15, "assign")


def test_infers_format_from_rule_matches(spark):
    rng = Random(3)
    texts = [
        f"{rng.randbytes(16).hex()} {generate_text(rng, 6).replace(' ', '')}"
        for _ in range(200)
    ]
    docs = documents(spark, make_doc_rows(["cut short: 3fa9c07be1d2485f6a0c", *texts]))
    (finding,) = scan_secrets(docs).where("doc_id = 0").first().findings
    assert finding[:4] == ("inferred", 11, 31, "hex")


def test_rules_match_expected_spans(spark, tmp_path):
    expected_spans = dict.fromkeys(EDGE_CASE_TEXTS, "") | {
        '😀 API_Key\' : "abc.def"': "assign:2:21",
        "token=short passwd  =123456": "assign:12:27",
        "token=token: 123456": "",
        "to\N{KELVIN SIGN}en=123456 secret=\n123456": "",
        "secret=" + "0f" * 12: "assign:0:31,hex:7:31",
        "AKIA" + "0" * 24 + " " + "a" * 23: "access:0:28,hex:4:28",
        "AKIA" + "Z" * 15: "",
    }
    result = document_secrets(
        spark, write_corpus(tmp_path, documents=make_doc_rows(expected_spans) * 2)
    )
    expected_rows = [
        (
            n,
            *(spans.count(kind) for kind in ("assign", "access", "hex")),
            hashlib.sha256(spans.encode()).hexdigest(),
        )
        for n, spans in enumerate(expected_spans.values())
    ]
    assert_same_rows(result.drop("spans"), expected_rows * 2)


@pytest.mark.parametrize("texts", [[], EDGE_CASE_TEXTS])
def test_returns_no_findings_without_credentials(spark, texts):
    assert [
        row.findings
        for row in scan_secrets(documents(spark, make_doc_rows(texts))).collect()
    ] == [[]] * len(texts)
