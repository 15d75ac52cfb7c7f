"""Personal data: base kinds against Python's re, checksums, context, odd rows.

All addresses and numbers here are made up for the tests."""

import random
import re
import time

from pyspark.sql import functions as F

from paystar.llm.personal_data import find_personal_data, span_list

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn_ok(digits):
    double = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in double) % 10 == 0


def plain_spans(text):
    found = []
    for rank, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m.group())
            if (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m.group().split("."))
                    or kind == "card" and 12 <= len(digits) <= 19 and luhn_ok(digits)
                    or kind == "phone" and 9 <= len(digits) <= 15):
                found.append((m.start(), rank, m.end(), kind))
    return ",".join(f"{k}:{s}:{e}" for s, _, e, k in sorted(found))


def spans(spark, texts, base_only=True):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("spans", F.lit(1))
    found = find_personal_data(docs)
    if base_only:
        found = found.withColumn("spans", F.filter("spans", lambda s: s["kind"].isin(*PLAIN)))
    return [r.s for r in found.select("doc_id", span_list(F.col("spans")).alias("s")).orderBy("doc_id").collect()]


def test_random_texts_match_plain_patterns(spark):
    pick = random.Random(7)
    pieces = ["a", "b.c", "@", ".", "-", "_", "+", "%", " ", "1", "23", "256", "4111 1111 1111 1111",
              "378282246310005", "+1 (555) 010-9999", "x@y.z", "é", "😀", "\n", "10.0.0.1", "--", "("]
    texts = ["".join(pick.choices(pieces, k=pick.randint(1, 25))) for _ in range(3000)]
    assert spans(spark, texts) == [plain_spans(t) for t in texts]


def test_sample_documents_match_plain_patterns(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").limit(400).collect()
    assert spans(spark, [r.text for r in docs]) == [plain_spans(r.text) for r in docs]


def test_long_runs_and_empty_texts(spark):
    texts = ["a" * 200_000, "7" * 200_000, "1-" * 50_000, "+1" + " " * 100_000, None, ""]
    assert spans(spark, texts) == [""] * 6
    many = "a@b.c " * 2_000
    assert spans(spark, [many]) == [plain_spans(many)]


def test_checksums_and_context_add_spans(spark):
    good, bad = "GB82 WEST 1234 5698 7654 32", "GB83 WEST 1234 5698 7654 32"
    texts = [f"pay to {good} now", f"pay to {bad} now", "her ssn is 078-05-1120", "part 078-05-1120"]
    assert spans(spark, texts, base_only=False) == ["iban:7:34", "", "ssn:11:22", ""]


def test_account_numbers_end_at_their_length(spark):
    number = "DE89 3704 0044 0532 0130 00"
    after = [" BIC COBADEFFXXX", " Bitte zahlen", " 250 EUR", " A", ", danke", "", " GB82 WEST 1234 5698 7654 32", "7"]
    found = ["iban:5:32"] * 6 + ["iban:5:32,iban:33:60", ""]
    assert spans(spark, [f"IBAN {number}{a}" for a in after], base_only=False) == found
    assert spans(spark, ["DE89370400440532013000 Bitte zahlen"], base_only=False) == ["iban:0:22"]


def test_context_reaches_over_other_matches_and_after_the_number(spark):
    texts = ["SSN 078-05-1120 and 219-09-9999", "078-05-1120, 219-09-9999 (SSN)", "078-05-1120 is her ssn",
             "ssn" + " " * 37 + "078-05-1120", "ssn" + " " * 38 + "078-05-1120", "078-05-1120" + "😀" * 37 + "ssn",
             "078-05-1120" + " " * 38 + "ssn"]
    assert spans(spark, texts, base_only=False) == [
        "ssn:4:15,ssn:20:31", "ssn:0:11,ssn:13:24", "ssn:0:11", "ssn:40:51", "", "ssn:0:11", ""]


def test_empty_table(spark):
    assert find_personal_data(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_many_matches_take_linear_time(spark):
    # Made-up addresses, as in a server log.
    n = 100_000
    line = "10.0.0.1 user@example.org ok\n"
    docs = spark.createDataFrame([(1, line * n)], "doc_id long, text string")
    began = time.monotonic()
    spans = find_personal_data(docs).first().spans
    assert time.monotonic() - began < 60
    assert [(s.start, s.end) for s in spans] == [x for k in range(n) for x in ((k * len(line), k * len(line) + 8), (k * len(line) + 9, k * len(line) + 25))]
