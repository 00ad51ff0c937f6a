import re

from pyspark.sql import functions as F

from agora.llm import pseudonyms

# All names, numbers and secrets here are made up for the test.
TEXTS = [
    None, "", "No personal data, version 4.0. costs 12.50 in 2024",
    "Card 4845168114407329 and 4845 1681 1440 7329", "Order 9807915762804490 is no card",
    "Write to some.body@mail.example.com today", "From 233.254.104.120, not 999.1.1.1", "Call +1 (017) 555-7713!",
    "Born 1984-02-29 or 29.02.1984 or 02/29/1984, never 2023-02-30", "key 9233a8ecf7c5b09fe5949719b6b82bc4",
    "x" * 100_000 + " 4845168114407329",
]


def changed(spark, texts, key="secret"):
    docs = spark.createDataFrame(list(enumerate(texts)), "n long, text string")
    return [r[0] for r in docs.orderBy("n").select(pseudonyms.pseudonymised(F.col("text"), key)).collect()]


def valid(number):
    digits = [int(d) for d in re.sub(r"\D", "", number)][::-1]
    return (sum(digits[::2]) + sum(d * 2 // 10 + d * 2 % 10 for d in digits[1::2])) % 10 == 0


def test_formats_stay_and_values_go(spark):
    new = changed(spark, TEXTS)
    assert new[:3] == TEXTS[:3] and new[4] == TEXTS[4]
    one, two = re.fullmatch(r"Card (\d{16}) and (\d{4} \d{4} \d{4} \d{4})", new[3]).groups()
    assert one == two.replace(" ", "") != "4845168114407329" and valid(one)
    assert re.fullmatch(r"Write to \S+@\S+ today", new[5]) and "some.body" not in new[5]
    address = re.fullmatch(r"From ([\d.]+), not 999\.1\.1\.1", new[6])[1]
    assert address != "233.254.104.120" and all(0 <= int(b) < 256 for b in address.split("."))
    assert re.fullmatch(r"Call \+1 \(\d{3}\) \d{3}-\d{4}!", new[7]) and new[7] != TEXTS[7]
    iso, dots, slashes = re.fullmatch(r"Born (\S+) or (\S+) or (\S+), never 2023-02-30", new[8]).groups()
    year, month, day = iso.split("-")
    assert (dots, slashes) == (f"{day}.{month}.{year}", f"{month}/{day}/{year}") and iso != "1984-02-29"
    assert re.fullmatch(r"key [0-9a-f]{32}", new[9]) and new[9] != TEXTS[9]
    assert new[10] == "x" * 100_000 + " " + one
    assert changed(spark, TEXTS) == new != changed(spark, TEXTS, "other")


def test_notations_of_one_number_stay_linked(spark):
    """Also a card in groups of 4, 6 and 5 digits, and addresses in emphasis."""
    phones = changed(spark, ["+14155551234", "+1 415 555 1234", "+1 (415) 555-1234", "+442071234567", "+44 20 7123 4567"])
    digits = [re.sub(r"\D", "", phone) for phone in phones]
    assert digits[0] == digits[1] == digits[2] != "14155551234" and digits[3] == digits[4] != "442071234567"
    assert digits[0][0] == "1" and digits[3][:2] == "44"
    card, mail, named = changed(spark, ["3782 822463 10005", "_joe@example.org_", "first_last@example.org"])
    assert re.fullmatch(r"\d{4} \d{6} \d{5}", card) and valid(card) and card != "3782 822463 10005"
    assert re.fullmatch(r"_u[0-9a-f]{16}@example\.com_", mail) and re.fullmatch(r"u[0-9a-f]{16}@example\.com", named)


def test_bank_accounts(spark):
    """Documentation examples of account numbers; the last one has wrong check digits."""
    texts = ["GB82 WEST 1234 5698 7654 32", "GB82WEST12345698765432", "DE89370400440532013000.", "GB83WEST12345698765432"]
    spaced, plain, german, wrong = changed(spark, texts)
    assert spaced.replace(" ", "") == plain != texts[1] and wrong == texts[3] and len(spaced) == len(texts[0])
    for account in (plain, german[:-1]):
        assert int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1
    assert plain[:2] == "GB" and plain[4:8] == "WEST" and re.fullmatch(r"DE\d{20}\.", german) and german != texts[2]


def test_numbers_are_permuted(spark):
    """Every value gets a pseudonym of its own."""
    dates = spark.range(20_000).select(F.date_add(F.lit("1950-01-01"), F.col("id").cast("int")).cast("string").alias("text"))
    addresses = spark.range(20_000).select(F.format_string("10.0.%d.%d", (F.col("id") / 256).cast("int"), F.col("id") % 256).alias("text"))
    for values in (dates, addresses):
        assert values.select(pseudonyms.pseudonymised(F.col("text"), "k").alias("p")).distinct().count() == 20_000


def test_no_python_in_the_plan(spark):
    plan = documents_plan(spark)
    assert "Python" not in plan and "Arrow" not in plan


def documents_plan(spark):
    docs = spark.createDataFrame([("a",)], "text string").select(pseudonyms.pseudonymised(F.col("text"), "k"))
    return docs._jdf.queryExecution().executedPlan().toString()
