"""Pseudonyms keep formats, links and validity; quality measures equal a plain count."""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import functions as F

from shopstream.llm import jobs
from shopstream.llm.pseudonyms import permuted_digits, pseudonymise
from shopstream.llm.quality_rules import apply_rules, binomial_tail, fit_cutoffs, measured

# Made-up personal data.
TEXTS = [
    "Call +1 (974) 555-3436 or mail ann.lee@mail.example.com on 2024-02-29.",
    "again +1 (974) 555-3436, card 4111 1111 1111 1111; not one: 4111111111111112",
    "host 10.0.255.1. version 3.0, 1.2.3, password=hunter2secret, 31/12/1999 and 2023-02-30",
    "clean text",
    "",
    None,
    "x" * 60_000 + "@",
    "clean text",
]


def luhn(number):
    digits = [int(c) for c in re.sub(r"\D", "", number)][::-1]
    return sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(digits)) % 10 == 0


def test_pseudonyms(spark):
    rows = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id int, text string").withColumn("value", F.lit("kept"))
    out = {r.doc_id: r for r in pseudonymise(rows, "key").collect()}
    phone = r"\+1 \(\d{3}\) \d{3}-\d{4}"
    assert re.search(phone, out[0].text)[0] == re.search(phone, out[1].text)[0] != "+1 (974) 555-3436"
    assert out[0].n_replaced == 3 and "ann.lee" not in out[0].text and re.search(r"on \d{4}-\d\d-\d\d\.$", out[0].text)
    card = re.search(r"card (\d{4} \d{4} \d{4} \d{4});", out[1].text)[1]
    assert luhn(card) and card != "4111 1111 1111 1111" and "4111111111111112" in out[1].text
    assert "10.0.255.1" not in out[2].text and "hunter2" not in out[2].text and "31/12/1999" not in out[2].text
    assert "version 3.0, 1.2.3" in out[2].text and "2023-02-30" in out[2].text
    for i in (3, 4, 5, 6, 7):
        assert out[i].text == TEXTS[i] and out[i].n_replaced == 0
    assert all(r.value == "kept" for r in out.values())
    assert pseudonymise(rows.limit(0), "key").collect() == []


def of_97(account):
    plain = account.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97


def test_more_formats_of_personal_data(spark):
    # Made-up values, and how their pseudonyms must look.
    values = {
        "+49 30 12345678": r"\+49 \d\d \d{8}",
        "+33 6 12 34 56 78": r"\+33 \d \d\d \d\d \d\d \d\d",
        "+1 555 123 4567": r"\+1 \d{3} \d{3} \d{4}",
        "555 123 4567": r"\d{3} \d{3} \d{4}",
        "123-45-6789": r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}",
        "DE89 3704 0044 0532 0130 00": r"DE\d\d \d{4} \d{4} \d{4} \d{4} \d\d",
        "DE89370400440532013000": r"DE\d{20}",
        "GB82 WEST 1234 5698 7654 32": r"GB\d\d WEST \d{4} \d{4} \d{4} \d\d",
        "2001:db8::1": r"(?:[0-9a-f]{1,4}:){7}[0-9a-f]{1,4}",
        "2001:0db8:0:0:0:0:0:1": r"(?:[0-9a-f]{1,4}:){7}[0-9a-f]{1,4}",
        "password: hunter2secret": r"password: [0-9a-f]{13}",
    }
    rows = spark.createDataFrame([(f"see {v} end",) for v in values], "text string")
    out = {}
    for (value, shape), row in zip(values.items(), pseudonymise(rows, "key").collect(), strict=True):
        found = re.fullmatch(rf"see ({shape}) end", row.text)
        assert found and found[1] != value and row.n_replaced == 1, (value, row.text)
        out[value] = found[1]
    accounts = [v for k, v in out.items() if k[:2] in ("DE", "GB")]
    assert [of_97(a) for a in accounts] == [1, 1, 1] and accounts[0].replace(" ", "") == accounts[1]
    assert out["2001:db8::1"] == out["2001:0db8:0:0:0:0:0:1"]
    assert out["+1 555 123 4567"] == "+1 " + out["555 123 4567"]


def test_lookalikes_stay(spark):
    # Made-up: a wrong check digit, C++ names, times, plain words after a colon, and numbers that were never issued.
    texts = ["GB83 WEST 1234 5698 7654 32", "std::add and face::b", "at 12:34:56", "password: required", "000-12-3456 and 12-345-6789"]
    rows = pseudonymise(spark.createDataFrame([(t,) for t in texts], "text string"), "key").collect()
    assert [r.text for r in rows] == texts and not any(r.n_replaced for r in rows)


def test_long_secrets_are_replaced_whole(spark):
    # Made-up secrets: a long key, a long hex string, one that begins with many digits, and a very long one.
    secrets = ["api_key=" + "Zq7-" * 50, "f0" * 100, "1" * 40 + "a" * 10, "secret=" + "y_" * 50_000]
    rows = spark.createDataFrame([(f"see {s} end",) for s in secrets], "text string")
    for secret, row in zip(secrets, pseudonymise(rows, "key").collect(), strict=True):
        name, _, value = secret.rpartition("=")
        found = re.fullmatch(rf"see {name}=?([0-9a-fA-F]+) end", row.text)
        assert row.n_replaced == 1 and len(found[1]) == len(value) and found[1] != value


def test_permutation_is_one_to_one(spark):
    numbers = spark.range(1000).select(F.lpad(F.col("id").cast("string"), 3, "0").alias("n"))
    found = numbers.select(permuted_digits(F.col("n"), "key", "x").alias("n"))
    assert found.distinct().count() == 1000 and found.subtract(numbers).count() == 0


def slow_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_measures_equal_a_plain_count(spark):
    texts = ["a b c a b c a", "a a a a", "one\n one\none\n\n \none", "é# $\x0bx | y", "w " * 30_000, None, "", "a b"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").withColumn("words", F.lit(1))
    for r in measured(rows).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == slow_measures(r.text)


def test_binomial_tail(spark):
    one = spark.range(1).select(binomial_tail(F.lit(2).cast("long"), F.lit(10).cast("long"), 0.3).alias("p")).first()
    assert abs(one.p - sum(c * 0.3**k * 0.7 ** (10 - k) for k, c in enumerate((1, 10, 45)))) < 1e-12


def test_rules_reject_few_good_documents(spark):
    good = " ".join(f"word{i}" for i in range(80))
    poor = " ".join(f"word{i}%%%" for i in range(80))
    rows = spark.createDataFrame([(good, 1)] * 900 + [(poor, 0)] * 100, "text string, label int")
    cutoffs = fit_cutoffs(rows)
    kept = apply_rules(rows.withColumn("stratum", F.lit(None).cast("string")), cutoffs).groupBy("label").agg(F.avg(F.col("kept").cast("int"))).collect()
    assert dict(map(tuple, kept)) == {1: 1.0, 0: 0.0}
    # Too few labels certify nothing, so only the base rules reject.
    assert fit_cutoffs(rows.limit(20)).count() == 0
    assert apply_rules(rows, fit_cutoffs(rows.limit(0))).where("not kept").count() == 0


def test_all_labels_certify_the_cutoffs(spark, tmp_path):
    # Made-up texts: of 42,000 labelled ones, 1,000 are long, 700 of these good.
    words = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(1_000)), lambda i: F.concat(F.lit("w"), i, F.col("mark"))), " ")
    rows = spark.range(42_000).withColumn("quality", F.when(F.col("id") < 300, 0).otherwise(1))
    rows = rows.withColumn("mark", F.when(F.col("quality") == 0, "%%%").otherwise(""))
    documents = rows.select(F.col("id").alias("doc_id"), F.when(F.col("id") < 1_000, words).otherwise("short").alias("text"))
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    rows.select(F.col("id").alias("doc_id"), "quality").write.parquet(f"{tmp_path}/labels.parquet")
    verdicts = jobs.quality_verdicts(spark, str(tmp_path)).where("doc_id < 1000")
    assert verdicts.where("kept").count() == verdicts.where("kept and doc_id >= 300").count() == 700


def test_pseudonyms_have_no_public_key(spark):
    assert jobs.pseudonym_key(spark) != jobs.pseudonym_key(spark)
    spark.conf.set("spark.shopstream.pseudonymKey", "made up for this test")
    assert jobs.pseudonym_key(spark) == "made up for this test"
    spark.conf.unset("spark.shopstream.pseudonymKey")
