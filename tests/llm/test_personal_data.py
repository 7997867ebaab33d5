"""Personal data against a brute-force search in Python. All names, numbers and keys are made up."""

import hashlib
import re

import pytest

from embag.llm.personal_data import BASE_KINDS, KINDS, document_personal_data, estimate_voters, find_personal_data, mask_personal_data

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
KEYS = ["9f86d081884c7d659a2feaa0c55ad015", "3b5d5c3712955042212316173ccf37be", "8b1a9953c4611296a827abf8c47804d7"]
TEXTS = [
    None, "", "plain words only", "write to a.b+c@mail.example.org, or x@y..z", "a@b.cd%e@f.gh_i@j.kl", "\x01a@b\x02c.de.",
    "hosts 1.2.3.4.5.6.7.8 and 256.1.1.1 and 010.0.0.255", "card 4111 1111-1111 1111, not 4111111111111112", "4111  1111 1111 1111",
    "call +1 (017) 555-7713. or +12 3", "é😀 +49 30 1234567 ü x@y.zz 4111111111111111", "1 2 3 4 5 " * 3000, "a.b" * 5000 + "@c" + ".d" * 5000,
    *(f'set token = "{k}" now' for k in KEYS), "Donaudampfschifffahrtsgesellschaft2 is long", "chapter-one-of-part-2-of-the-book",
]


def luhn(digits):
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def expected(text):
    found = []
    for kind in BASE_KINDS:
        for m in re.finditer(PATTERNS[kind], text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": all(int(p) < 256 for p in m[0].split(".") if kind == "ip"),
                    "card": 12 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]:
                found.append((m.start(), KINDS.index(kind), m.end()))
    return sorted(found)


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, len(t or ""), "clash") for i, t in enumerate(TEXTS)] + [(None, "x@y.zz", 6, None), (3, TEXTS[3], 0, "again")]
    return spark.createDataFrame(rows, "doc_id long, text string, n_chars long, kind string")


def test_formats_match_python(docs):
    for row in find_personal_data(docs).collect():
        assert [tuple(s) for s in row.found if s.kind < 4] == expected(row.text), row.text[:80]


def test_counts_and_digest_per_document(spark, docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = document_personal_data(spark, str(tmp_path)).where("doc_id IS NOT NULL").collect()
    rows = {(r.doc_id, *r[1:6]) for r in found}
    spans = {i: expected(t) for i, t in enumerate(TEXTS)}
    listed = {i: ",".join(f"{KINDS[k]}:{start}:{end}" for start, k, end in s) for i, s in spans.items()}
    assert rows == {(i, *(sum(k == kind for _, k, _ in s) for kind in range(4)), hashlib.sha256(listed[i].encode()).hexdigest()) for i, s in spans.items()}


def test_secrets_are_told_from_long_words(docs):
    found = {r.text: [r.text[s.start:s.end] for s in r.found if s.kind == 4] for r in find_personal_data(docs).collect()}
    assert [found[f'set token = "{k}" now'] for k in KEYS] == [[k] for k in KEYS]
    assert sum(map(len, found.values())) == len(KEYS)


def test_short_passwords_after_a_credential_name(spark):
    # Made-up passwords, and words that are none.
    secrets = {'password = "Tr0ub4dor"': "Tr0ub4dor", "DB_PASSWORD=hunter2, then": "hunter2", "{'pwd': 'p$ss w0rd'}": None, "passwd: x!Y-9$kk#abcdefghijk12345.": "x!Y-9$kk#abcdefghijk12345",
               "The key: patience and time": None, "Password: required": None, "monkey = b4nana": None, "token: https://a.example/b1": None}
    rows = spark.createDataFrame([(t,) for t in secrets], "text string")
    found = {r.text: [r.text[s.start:s.end] for s in r.found if s.kind == 4] for r in find_personal_data(rows).collect()}
    assert found == {t: [s] if s else [] for t, s in secrets.items()}


def test_masks_replace_spans(docs):
    masked = {r.doc_id: r for r in mask_personal_data(docs).collect()}
    assert masked[0].text is None and masked[2].text == TEXTS[2]
    assert masked[10].text == "é😀 [PHONE] ü [EMAIL] [CARD]" and masked[10].n_chars == len(masked[10].text)
    assert docs.columns == mask_personal_data(docs).columns


def test_clashing_columns_stay(spark):
    rows = spark.createDataFrame([("write to x@y.zz", "own", "mine", 1)], "text string, found string, row string, masked int")
    assert mask_personal_data(rows).first().asDict() == {"text": "write to [EMAIL]", "found": "own", "row": "mine", "masked": 1}


def test_time_grows_with_the_number_of_matches(spark):
    # Copying the list of matches for each one would take an hour.
    text = "411111111111 " * 200_000 + "x@y.zz 4111111111111111"
    found = find_personal_data(spark.createDataFrame([(text,)], "text string")).first().found
    assert [tuple(s) for s in found] == expected(text)


def test_reliabilities_follow_agreement():
    voters = estimate_voters({"111": 90, "110": 10, "000": 880, "001": 20})
    assert voters.belief("111") > 0.9 > 0.1 > voters.belief("001")


def test_empty_table(spark, docs):
    assert find_personal_data(docs.limit(0)).count() == 0
