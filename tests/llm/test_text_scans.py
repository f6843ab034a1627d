import pytest

from candlelake.llm import license_scan, personal_data, quality_rules, secret_scan
from candlelake.llm.language_id import gram_counts
from candlelake.llm.text import row_key, without

from . import plain


@pytest.fixture(scope="module")
def texts():
    return plain.made_up_texts(1500)


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, text, "note", k) for k, text in enumerate(texts)]
    # Further columns share names with what the operators return.
    return spark.createDataFrame(rows, "doc_id long, text string, spans string, kept long")


def by_id(frame):
    return {row.doc_id: row for row in frame.collect()}


def test_secrets_equal_plain_matching(docs, texts):
    found = by_id(secret_scan.scan(docs))
    for k, text in enumerate(texts):
        want, row = plain.secret_spans(text), found[k]
        assert row.base_sha256 == plain.digest(want, ["assign", "access", "hex"]), text
        assert (row.n_assign, row.n_access, row.n_hex) == tuple(sum(s[1] == kind for s in want) for kind in range(3))


def test_tokens_with_a_fixed_lead_are_secrets_too():
    # Made up for the test.
    text = "key ghp_" + "a1B2" * 9 + " and -----BEGIN RSA PRIVATE KEY-----"
    kinds = {secret_scan.RULES[k].kind for _, k, _ in secret_scan.find_secrets(text)}
    assert kinds == {"code_host", "private_key"}


def test_personal_data_equals_plain_matching(docs, texts):
    found = by_id(personal_data.find(docs))
    for k, text in enumerate(texts):
        want = plain.personal_spans(text)
        assert found[k].base_sha256 == plain.digest(want, personal_data.KINDS), text
        kinds = [span[1] for span in want]
        assert [found[k][f"n_{kind}"] for kind in personal_data.KINDS] == [kinds.count(number) for number in range(4)]


def test_reliable_cues_discover_identifiers_without_a_known_form(spark):
    # Invented numbers; the cue "dial:" mostly announces phone numbers.
    rows = [(k, f"please dial: +1555010{k:04d} today") for k in range(12)] + [(99, "or dial: AB-7712-0045 today")]
    docs = spark.createDataFrame(rows + [(100, "model AB-7712-9999")], "doc_id long, text string")
    found = by_id(personal_data.find(docs))
    assert found[99].spans == "phone_cued:9:21" and found[100].spans == ""
    masked = by_id(personal_data.mask(docs))
    assert masked[99].text == "or dial: [phone] today" and masked[0].text == "please dial: [phone] today"
    assert masked[100].text == "model AB-7712-9999"


def test_many_unknown_numbers_do_not_make_a_cue_unreliable(spark):
    # Invented numbers; "said" announces some as well, but mostly ordinary words.
    forms = ["(555) 010-{:04d}", "555 010 {:04d}", "555.010.{:04d}", "555-010-{:04d}"]
    unknown = [forms[k % 4].format(k) for k in range(12)]
    rows = [f"please call +1555010{k:04d} today" for k in range(12)] + [f"please call {number} today" for number in unknown]
    rows += [f"she said +1555011{k:04d} today" for k in range(6)] + ["she said hello"] * 20 + ["she said 555-012-0000"]
    masked = by_id(personal_data.mask(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")))
    assert {masked[k].text for k in range(24)} == {"please call [phone] today"}
    assert masked[len(rows) - 1].text == rows[-1]


def test_masking_keeps_rows_columns_and_clean_texts(docs, texts):
    masked = personal_data.mask(docs)
    assert masked.columns == docs.columns
    kept = by_id(masked)
    assert len(kept) == len(texts)
    for k, text in enumerate(texts):
        if not plain.personal_spans(text):
            assert kept[k].text == text


def test_license_phrases_equal_plain_search(docs, texts):
    found = by_id(license_scan.scan(docs))
    for k, text in enumerate(texts):
        words, places = plain.license_places(text)
        row = found[k]
        assert (row.n_words, row.n_base) == (words, len(places)), text
        assert (row.first_word, row.last_word) == ((places[0][0], places[-1][0]) if places else (None, None)), text
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(filter(None, row.base_labels.split(","))) <= set(row.labels.split(",")) and 0 <= row.score <= 1


def test_a_longer_license_name_suppresses_the_shorter_one(spark):
    rows = [(1, "Licensed under the GNU General Public License, version 3."), (2, "Licensed under CC BY-NC 4.0.")]
    found = by_id(license_scan.scan(spark.createDataFrame(rows, "doc_id long, text string")))
    assert found[1].labels == "gpl,gpl-3.0" and found[2].labels == "cc-by,cc-by-nc"


@pytest.fixture(scope="module")
def notices(spark):
    rows = [
        ("SPDX-License-Identifier: MIT", "mit"),
        ("SPDX-License-Identifier: (Apache-2.0 OR MIT)", "apache-2.0,mit"),
        ("// SPDX-License-Identifier: GPL-3.0-or-later", "gpl-3.0"),
        ("SPDX-License-Identifier: LGPL-2.1", "lgpl-2.1"),
        ("SPDX-License-Identifier: MPL-2.0", "mpl-2.0"),
        ("SPDX-License-Identifier: ISC", "isc"),
        ("SPDX-License-Identifier: Zlib", "zlib"),
        ("This tool is GPLv3.", "gpl-3.0"),
        ("Code: Apache-2.0", "apache-2.0"),
        ("Released under MIT.", "mit"),
        ("Permission is hereby granted, free of charge, to any person obtaining a copy", "mit"),
        ("Permission is hereby granted, free of charge, to any person obtaining a copy of the Font Software", "ofl-1.1"),
        ("Redistribution and use in source and binary forms, with or without modification", "bsd"),
        ("Neither the name of the owner may be used to endorse or promote products derived from it", "bsd-3-clause"),
        ("Researchers at MIT compress with zlib under Apache.", ""),
    ]
    return rows, spark.createDataFrame([(k, text) for k, (text, _) in enumerate(rows)], "doc_id long, text string")


def test_identifiers_short_names_and_license_texts_have_labels(notices):
    rows, docs = notices
    found = by_id(license_scan.scan(docs))
    assert {text: found[k].labels for k, (text, _) in enumerate(rows)} == dict(rows)


def test_quality_counts_equal_plain_counts(docs, texts):
    labels = docs.sparkSession.createDataFrame([], "doc_id long, quality int")
    found = by_id(quality_rules.judge(docs, labels, stratum="spans"))
    for k, text in enumerate(texts):
        row = found[k]
        if len(text or "") < 5000:
            want = plain.quality_counts(text)
            assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == want, text
        assert row.base_failed == (row.n_words < 10 or 100 * row.n_repeat_words > 20 * row.n_words)
        assert row.kept == (not row.base_failed)


def test_learned_cutoffs_reject_junk_and_respect_the_limit(spark):
    good = [(k, " ".join(f"word{k}x{j}" for j in range(30)), "en") for k in range(1500)]
    junk = [(k, " ".join(f"w{k}x{j}###" for j in range(30)), "en") for k in range(1500, 1600)]
    docs = spark.createDataFrame(good + junk, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(k, int(k < 1500)) for k in range(1600)], "doc_id long, quality int")
    kept = {row.doc_id for row in quality_rules.judge(docs, labels).where("kept").collect()}
    assert kept == set(range(1500))


@pytest.mark.parametrize("rejected, holds", [(0, True), (4, True), (5, False), (20, False)])
def test_exact_bound(rejected, holds):
    # 1 percent of 1,300: the probability of 4 or fewer is 0.37 percent, of 5 or fewer 1.07 percent.
    assert quality_rules.bound_holds(rejected, 1300, 0.01, 0.01) == holds


def test_texts_with_very_many_matches(spark):
    # Invented addresses and notices, 20,000 and 2,000 in one text.
    words = [f"mail user{k}@example.org é now" for k in range(20_000)]
    docs = spark.createDataFrame([(1, " ".join(words))], "doc_id long, text string")
    assert personal_data.find(docs).first()["n_email"] == 20_000
    assert personal_data.mask(docs).first()["text"] == " ".join(["mail [email] é now"] * 20_000)
    notices = " ".join(f"part {k} is under the MIT license" for k in range(2_000))
    found = license_scan.scan(spark.createDataFrame([(1, notices)], "doc_id long, text string")).first()
    assert found["n_base"] == 2_000 and found["labels"] == "mit"


def test_columns_may_have_any_name(spark):
    names = ["row", "key", "found", "extra", "_key", "rejected_key", "a.b"]
    schema = ", ".join(["doc_id long", "text string", *(f"`{name}` string" for name in names)])
    docs = spark.createDataFrame([(1, "to a@b.org now", *names), (2, None, *names)], schema)
    masked = personal_data.mask(docs)
    assert masked.columns == docs.columns
    assert {tuple(r) for r in masked.collect()} == {(1, "to [email] now", *names), (2, None, *names)}
    rejected = docs.where("doc_id = 1").select(row_key().alias("doc_id"))
    assert [r["doc_id"] for r in without(docs, rejected).collect()] == [2]


@pytest.mark.parametrize("text, has_letter", [("½ ² ① Ⅷ 12 _", False), ("12 é", True), ("漢", True), ("", False), (None, False)])
def test_signs_for_numbers_are_no_letters(text, has_letter):
    assert (gram_counts(text) is not None) == has_letter
