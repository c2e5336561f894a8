"""All addresses and numbers here are made up for the tests."""

import random
import re
import time

from pyspark.sql import functions as F

from shelfmark.llm import personal_data as pd_

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, s):
    digits = [int(c) for c in s if c in "0123456789"]
    if kind == "ip":
        return all(int(p) <= 255 for p in s.split("."))
    if kind == "card":
        total = sum(d if k % 2 == 0 else (2 * d if d < 5 else 2 * d - 9) for k, d in enumerate(reversed(digits)))
        return 16 <= len(digits) <= 19 and total % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def brute(text):
    return [(k, *m.span()) for k, p in PATTERNS.items() for m in re.finditer(p, text) if valid(k, m[0])]


def base(text):
    return [(s["kind"], s["start"], s["end"]) for s in pd_.find_spans(text) if s["kind"] != "iban"]


def test_spans_equal_the_plain_patterns():
    rng = random.Random(8)
    pieces = ["a.b@c.de", "x@y", "@", "a@b.c_d@e.f", "1.2.3.4", "10.0.0.256", "0001.02.3.4.5.6.7.8", "+49 (30) 1234-567",
              "4111 1111 1111 1111", "5500-0000-0000-0004", "4111111111111112", "+", "é", " ", "-", ".", "12", "Ünï"]
    for _ in range(20000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randint(1, 9)))
        assert base(text) == brute(text), text


def test_account_numbers_pass_mod_97():
    kinds = [s["kind"] for s in pd_.find_spans("Konto DE89 3704 0044 0532 0130 00, not DE88 3704 0044 0532 0130 00.")]
    assert kinds.count("iban") == 1


def test_account_numbers_end_where_their_country_says():
    def ibans(text):
        return [text[s["start"]:s["end"]] for s in pd_.find_spans(text) if s["kind"] == "iban"]
    de, gb, fr = "DE89370400440532013000", "GB82 WEST 1234 5698 7654 32", "FR14 2004 1010 0505 0001 3M02 606"
    for code in (de, gb, fr, "NO9386011117947", "MT84MALT011000012345MTLCAST001S"):
        for after in ("", " BIC COBADEFFXXX", " 12 EUR", "BIC: COBADEFF", ".", "\n" + code):
            assert ibans(f"IBAN {code}{after}")[0] == code
    assert ibans(f"{de} {gb} {fr}") == [de, gb, fr]
    assert ibans(f"DE12 {de}") == [de]
    assert ibans(f"{de}1") == ibans(f"X{de}") == []
    assert pd_.redact(f"IBAN {de} BIC COBADEFFXXX") == "IBAN [IBAN] BIC COBADEFFXXX"


def test_context_changes_the_score():
    def score(t):
        return pd_.find_spans(t)[0]["score"]
    assert score("server 10.1.2.3") > score("so 10.1.2.3") > score("version 10.1.2.3")


def test_long_runs_take_linear_time():
    began = time.time()
    for run in ("1" * 400_000, "a" * 400_000, "a" * 400_000 + "@", "1." * 200_000, "@" * 200_000, "A1" * 200_000):
        pd_.find_spans(run)
    assert time.time() - began < 10


def test_redaction(spark):
    rows = [(1, "Mail a.b@c.de or +49 30 1234567.", 32, "x"), (2, None, 0, None), (3, "clean", 77, "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, clean string")
    got = {r.doc_id: r for r in pd_.redact_documents(docs).collect()}
    assert got[1].text == "Mail [EMAIL] or [PHONE]." and got[1].n_chars == len(got[1].text) and got[1].clean == "x"
    assert got[2].text is None and got[3].n_chars == 77
    assert pd_.redact_documents(docs).columns == docs.columns


def test_report(spark, tmp_path):
    texts = {1: "é a@b.cd 1.2.3.4", 2: None, 3: ""}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").withColumn("found", F.lit(1)).write.parquet(
        str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r for r in pd_.personal_data_report(spark, str(tmp_path)).collect()}
    assert got[1].spans == "email:2:8,ip:9:16" and (got[1].n_email, got[1].n_ip, got[1].n_card) == (1, 1, 0)
    assert got[2].spans == got[3].spans == "" and got[2].base_sha256 == got[3].base_sha256
