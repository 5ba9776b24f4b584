"""Test license name matching against brute force, and template matching on modified notices."""

import math
import random
import re

import pytest

from tests.llm.brute_force import named_in
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from wardflow.llm.licenses import (
    TEMPLATES,
    LicenseTemplate,
    scan_licenses,
    tokenize_template,
)

MIT = next(template.text for template in TEMPLATES if template.label == "mit")


def test_finds_license_names_at_any_position(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "MIT License",
        "license mit",
        "general public license gnu general",
        "submit license, mit licenses, mit\u00a0license, MİT license, cc x by",
        "cc_BY-cc cc by; GNU\nGeneral  Public--License (Apache/License)",
        "cc by " * 5_000,
        f"{generate_text(1, 30_000)} mit license",
    ]
    extra_rows = [(None, "cc by", None), *[(99, "mit license", None)] * 2]
    actual = scan_licenses(documents(spark, texts, extra_rows)).collect()
    input_rows = [*enumerate(texts), *(row[:2] for row in extra_rows)]
    assert sorted((row[:6] for row in actual), key=repr) == sorted(
        ((doc_id, *named_in(text)) for doc_id, text in input_rows), key=repr
    )
    for row in actual:
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert row.score == (1 if row.labels else 0)


def test_detects_each_template_alone_and_concatenated(spark):
    texts = [
        f"{generate_text(n, 30)} {template.text} {generate_text(-n, 30)}"
        for n, template in enumerate(TEMPLATES)
    ]
    *individual_rows, combined_row = sorted(
        scan_licenses(documents(spark, [*texts, " ".join(texts)])).collect()
    )
    assert all(
        template.label in row.labels.split(",")
        for template, row in zip(TEMPLATES, individual_rows)
    )
    assert {template.label for template in TEMPLATES} <= set(
        combined_row.labels.split(",")
    )


def test_tolerates_small_edits_but_requires_key_phrases_and_word_order(spark):
    texts = [
        MIT.replace("any person obtaining", "anyone who has ever obtained"),
        MIT.split(" ", 3)[3],
        MIT.replace("free of charge", "for a charge"),
        "free of charge without restriction " + " ".join(sorted(MIT.split())),
        "the GNU General Public License, version 2",
    ]
    actual = sorted(scan_licenses(documents(spark, texts)).collect())
    assert [row.labels for row in actual] == ["mit", "mit", "", "", "gpl,gpl-2.0"]
    assert 0.7 < actual[0].score < 1 and actual[0].n_base == 0


def test_custom_templates_replace_defaults(spark):
    custom_templates = [
        LicenseTemplate("beer", "you can buy me a beer in return", ["a beer"])
    ]
    docs = documents(spark, ["MIT License: you may buy me a beer in return."])
    assert scan_licenses(docs, custom_templates, names={}).first().labels == "beer"


def test_scan_plan_has_no_python_udf_or_shuffle(spark, data_dir, capsys):
    scan_licenses(spark.read.parquet(f"{data_dir}/documents.parquet")).explain()
    assert not re.search("Python|Arrow|Pandas|Exchange", capsys.readouterr().out)


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(documents(spark, [])).collect() == []


def test_splits_words_only_on_ascii_separators(spark):
    code_points = [*range(0x100), 0x130, 0x2028, 0x212A, 0xFFFF, 0x1F600, 0x10FFFF]
    texts = [f"mit{chr(code)}license" for code in code_points]
    docs = spark.createDataFrame(
        list(zip(code_points, texts)), "doc_id long, text string"
    )
    expected = [
        2 if code < 0x80 and not chr(code).isalnum() else 1 for code in code_points
    ]
    assert [row.n_words for row in sorted(scan_licenses(docs).collect())] == expected
    assert [len(tokenize_template(text)) for text in texts] == expected


def test_labels_and_scores_match_brute_force(spark):
    rng = random.Random(0)
    vocabulary = [f"w{n}" for n in range(25)]
    template_tokens = [rng.sample(vocabulary, 8) for _ in range(4)]
    templates = [
        LicenseTemplate(f"t{n}", " ".join(tokens), [tokens[3]])
        for n, tokens in enumerate(template_tokens)
    ]

    def add_noise(tokens):
        mutated = [
            rng.choice(vocabulary) if rng.random() < 0.25 else word for word in tokens
        ]
        return (
            rng.choices(vocabulary[:9], k=rng.randint(0, 3))
            + mutated[rng.randint(0, 1) :]
        )

    texts = [
        add_noise(rng.choice(template_tokens)) + add_noise(rng.choice(template_tokens))
        for _ in range(150)
    ]
    doc_freq = {word: sum(word in words for words in texts) for word in vocabulary}
    idf = {word: 1 + math.log(151 / (1 + count)) for word, count in doc_freq.items()}

    def iter_coverage_scores(words, tokens):
        word_at = dict(enumerate(words))
        for start in range(-8, len(words)):
            window = [word_at.get(start + offset) for offset in range(8)]
            matched_idf = sum(
                idf[word] for word, other in zip(tokens, window) if word == other
            )
            yield matched_idf / sum(map(idf.get, tokens)) * (tokens[3] in window)

    docs = documents(spark, map(" ".join, texts))
    for row in scan_licenses(docs, templates, {}, slack=0).collect():
        best_scores = [
            max(iter_coverage_scores(texts[row.doc_id], tokens))
            for tokens in template_tokens
        ]
        assert row.labels == ",".join(
            f"t{n}" for n, score in enumerate(best_scores) if score >= 0.7
        )
        assert row.score == pytest.approx(
            max(best_scores) * (max(best_scores) >= 0.7), abs=1e-5
        )
