"""Credentials of every form.  All keys, passwords and addresses here are made up for the tests."""

from __future__ import annotations

import random

from quire.llm import secrets

VALUES = {
    'password = "{}"': "Zx9kQ2mT7p",
    "api_key: {}": "qWmZbTkRvYxPlCsNdHgJfUeA",
    "see postgres://app:{}@db/prod": "Qm4x8Lr2",
    "client_secret={}": "ab1~Cd2.Ef3~Gh4.Ij5~Kl6",
    "'passphrase': '{}', 'user': 'me'": "four words, one blank",
    "credential: password: {}": "h!7",
    "mail by {} today": "SG.aBcDeFgHiJkLmNoPqRsTuV.wXyZaBcDeFgHiJkLmNoPqRsTuVwXyZ",
}
OTHERS = ["http://host:8080/a@b", "token: the next word", "password=''", "no secret here"]


def test_candidates_are_whole_values():
    for form, value in VALUES.items():
        text = form.format(value)
        assert value in [text[a:b] for a, b in secrets.candidate_spans(text)], text


def test_credentials_of_every_form_are_redacted(spark):
    rng = random.Random(2)
    digits = lambda n: "".join(rng.choice("0123456789abcdef") for _ in range(n))
    usual = [f"words password={digits(18)} and more" if i % 2 else f"see commit {digits(40)} for it" for i in range(200)]
    texts = usual + [form.format(value) for form, value in VALUES.items()] + OTHERS
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    clean = {r.doc_id: r.text for r in secrets.redacted(docs, secrets.scan(docs)).collect()}
    left = [t for i, t in clean.items() if any(v in t for v in VALUES.values())]
    assert not left
    assert [clean[len(texts) - len(OTHERS) + i] for i in range(len(OTHERS))] == OTHERS


def test_language_counts_all_texts(spark):
    texts = ["Plain words, plain letters", None, "no finding stands near these plain words"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    language = secrets.Language(secrets.word_counts(docs))
    assert language.words.pattern.startswith("plain|words|") and "finding" in language.words.pattern
    assert language.pairs["pl"] > language.pairs["nd"] > language.unseen and "xq" not in language.pairs


# Values that stand where credentials do but open nothing.
HARMLESS = ["changeme", "your-password-here", "example-token", "placeholder_value", "insert_key_here", "get_password()"]
HARMLESS += ["settings.api_secret", "read_from_config", "default-password", "not_a_real_secret", "form.password.data"]
HARMLESS += ["enter-your-token", "replace_this_value", "sample_password", "user_input_value", "os.environ.secret"]


def test_forest_removes_what_the_rules_accept(spark):
    rng = random.Random(4)
    letters = "abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ23456789"
    real = ["".join(rng.choice(letters) for _ in range(rng.randint(10, 30))) for _ in range(80)]
    forms = ["password={}", "api_key: {}", "set token = {} first", "client_secret={}"]

    def documents(values):
        return spark.createDataFrame([(i, rng.choice(forms).format(v)) for i, v in enumerate(values)], "doc_id long, text string")

    known = documents(HARMLESS[::2] * 5 + real[:40])
    reviewed = secrets.findings(known)
    reviewed = reviewed.withColumn("label", (~reviewed.candidate.isin(HARMLESS)).cast("double"))
    unknown = documents(HARMLESS[1::2] + real[40:])
    assert secrets.labelled(secrets.findings(unknown)).where("label = 0").count() == 0
    scanned = {r.candidate: r.secret for r in secrets.scan(unknown, reviewed=reviewed).collect()}
    assert sum(scanned[v] for v in HARMLESS[1::2]) <= 2
    assert sum(scanned[v] for v in real[40:]) >= 38
