"""Parse raw delimited text lines into typed records.

Every raw table is one string column ``line`` holding one file line per row.
Each ``check_*`` function adds the parsed fields and a ``reason`` column that is
null for a well-formed line and names the broken rule otherwise, so the same
pass can feed both the parsed table and a quarantine table. Parsing is pure
column expressions: it runs inside whole-stage code generation, needs no
shuffle and pushes through to the scan.

Fields are cut with ``split(..., -1)`` so trailing empty fields are kept and
counted, and read with ``get`` so a short line gives null instead of an error
under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType, StringType, StructType

# A decimal number as written in the files: optional sign, digits, optional fraction.
DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# A whole number: optional sign and digits.
INTEGER = r"^[+-]?[0-9]+$"

USER_FIELDS = ["uid", "fname", "lname", "addr", "city", "state", "zip", "country", "uname", "dob"]
ITEM_DIM = 100


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Load a raw line table: Parquet with a ``line`` column, or plain text files."""
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path).select("line")
    return spark.read.text(path).select(F.col("value").alias("line"))


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_lines(spark, table_path(data_dir, name))


def fields(sep: str, col: str = "line") -> Column:
    """All pieces of ``col`` split on the literal separator ``sep``, empty ones kept."""
    return F.split(F.col(col), _quote(sep), -1)


def _quote(sep: str) -> str:
    return "".join("\\" + c if c in r".[]{}()\*+?^$|" else c for c in sep)


def decimal_or_null(text: Column) -> Column:
    """``text`` as a double when it is a plain decimal number, else null."""
    return F.when(text.rlike(DECIMAL), text.cast("double"))


def _keep(df: DataFrame, cond: Column, cols: tuple[str, ...]) -> DataFrame:
    """The rows of ``df`` meeting ``cond``, projected to ``cols``.

    Rows are emitted by exploding a zero-or-one element array rather than by a
    filter: the optimizer pushes a filter below the projection that split the
    line and inlines the split into it, which would split every line again for
    each field the rule looks at.
    """
    kept = F.explode(F.when(cond, F.array(F.struct(*cols))).otherwise(F.array())).alias("_row")
    return df.select(kept).select("_row.*")


def well_formed(df: DataFrame, *cols: str) -> DataFrame:
    """Rows whose line passed its rule, with the parsed columns."""
    return _keep(df, F.col("reason").isNull(), cols)


def quarantined(df: DataFrame) -> DataFrame:
    """Rows whose line failed its rule: the raw line and why."""
    return _keep(df, F.col("reason").isNotNull(), ("line", "reason"))


def strict(df: DataFrame, *cols: str) -> DataFrame:
    """The parsed columns of a checked table, failing the job on the first malformed line.

    Whether a line gives a row depends on the check, so it fires whichever columns are read, also by a mere count.
    """
    message = F.concat(F.lit("malformed line ("), F.col("reason"), F.lit("): "), F.col("line"))
    return _keep(df, F.when(F.col("reason").isNotNull(), F.raise_error(message).cast("boolean")).otherwise(True), cols)


def parse(df: DataFrame, cols: list[str], on_malformed: str = "drop") -> DataFrame:
    """The parsed rows of a checked table under a malformed-line policy.

    ``drop`` keeps well-formed lines only, ``fail`` raises on the first
    malformed line, ``keep`` returns every line with its ``reason`` (null
    when well formed).
    """
    if on_malformed == "drop":
        return well_formed(df, *cols)
    if on_malformed == "fail":
        return strict(df, *cols)
    if on_malformed == "keep":
        return df.select("line", *cols, "reason")
    raise ValueError(f"on_malformed must be 'drop', 'fail' or 'keep', not {on_malformed!r}")


def read_table(spark: SparkSession, path: str, table: str, on_malformed: str = "drop") -> DataFrame:
    """Read the raw line table at ``path`` with the built-in rule of ``table`` (see ``CHECKS``)."""
    check, cols = CHECKS[table]
    return parse(check(read_lines(spark, path)), cols, on_malformed)


def check_delimited(lines: DataFrame, sep: str, schema: StructType | str, exact: bool = True) -> DataFrame:
    """Adds the fields of ``schema``, ``exact_width`` and ``reason``; ``sep`` is taken literally.

    A line needs as many fields as the schema, or with ``exact=False`` at least as many. Text stays as written;
    a field for a number column must be a plain decimal or whole number that fits its type.
    """
    fields_ = (StructType.fromDDL(schema) if isinstance(schema, str) else schema).fields
    n, width = F.col("_n"), len(fields_)
    values, reason = [], F.when(n != width if exact else n < width, F.format_string(f"expected {width} fields, found %d", n))
    for i, field in enumerate(fields_):
        kind = field.dataType
        value = _piece(i)
        if isinstance(kind, NumericType):
            value = F.when(value.rlike(INTEGER if isinstance(kind, IntegralType) else DECIMAL), value.try_cast(kind))
            reason = reason.when(value.isNull(), F.lit(f"{field.name} is not a number"))
        elif not isinstance(kind, StringType):
            raise ValueError(f"{field.name}: only text and number columns can be read, not {kind.simpleString()}")
        values.append(value)
    checked = _split_once(lines, sep).withColumn("_reason", reason)
    ok = F.col("_reason").isNull()
    return checked.select(
        "line", *[F.when(ok, v).alias(f.name) for v, f in zip(values, fields_)],
        F.when(ok, n == width).alias("exact_width"), F.col("_reason").alias("reason"),
    )


def read_delimited(
    spark: SparkSession, path: str, sep: str, schema: StructType | str, exact: bool = True, on_malformed: str = "drop"
) -> DataFrame:
    """Read delimited text lines at ``path`` into the caller's schema (see :func:`check_delimited`)."""
    names = (StructType.fromDDL(schema) if isinstance(schema, str) else schema).names
    return parse(check_delimited(read_lines(spark, path), sep, schema, exact), names, on_malformed)


def _split_once(lines: DataFrame, sep: str) -> DataFrame:
    """``lines`` with its pieces ``_f`` and their count ``_n`` computed once per line.

    Kept as a projection of its own so that the split (a regex for multi-character
    separators) is not repeated in every branch of the checks that use it.
    """
    return lines.select("line", fields(sep).alias("_f")).withColumn("_n", F.size("_f"))


def _piece(i: int) -> Column:
    return F.get(F.col("_f"), i)


# --- adjacency: uid<TAB>f1,f2,... -------------------------------------------------

def check_adjacency(lines: DataFrame) -> DataFrame:
    """Adds ``uid``, ``friends`` (non-empty pieces, in order, repeats kept) and ``reason``.

    A line is well formed when it holds exactly one TAB. A well-formed line may
    list nobody (``friends`` is then empty).
    """
    ok = F.col("_n") == 2
    friends = F.filter(F.split(_piece(1), ",", -1), lambda x: x != "")
    return _split_once(lines, "\t").select(
        "line",
        F.when(ok, _piece(0)).alias("uid"),
        F.when(ok, friends).alias("friends"),
        F.when(~ok, F.lit("expected exactly one TAB")).alias("reason"),
    )


def adjacency_lines(lines: DataFrame) -> DataFrame:
    """Every well-formed adjacency line as (uid, friends), empty lists included."""
    return well_formed(check_adjacency(lines), "uid", "friends")


def adjacency(lines: DataFrame) -> DataFrame:
    """Well-formed adjacency lines that list at least one friend: (uid, friends)."""
    return adjacency_lines(lines).where(F.size("friends") > 0)


# --- users: ten comma-separated fields --------------------------------------------

def check_users(lines: DataFrame, min_fields: int = 10) -> DataFrame:
    """Adds the ten profile columns and ``reason``; fields past the tenth are ignored."""
    ok = F.col("_n") >= min_fields
    cols = [F.when(ok, _piece(i)).alias(name) for i, name in enumerate(USER_FIELDS)]
    return _split_once(lines, ",").select(
        "line", *cols,
        F.when(~ok, F.format_string("expected at least 10 fields, found %d", F.col("_n"))).alias("reason"),
    )


def users(lines: DataFrame) -> DataFrame:
    return well_formed(check_users(lines), *USER_FIELDS)


# --- business: bid::full_address::categories --------------------------------------

def check_business(lines: DataFrame, exact: bool = True) -> DataFrame:
    """Adds ``bid``, ``full_address``, ``categories`` and ``reason``.

    ``exact`` requires exactly three fields; otherwise three or more are
    accepted and the first three used.
    """
    n = F.col("_n")
    ok = (n == 3) if exact else (n >= 3)
    return _split_once(lines, "::").select(
        "line",
        F.when(ok, _piece(0)).alias("bid"),
        F.when(ok, _piece(1)).alias("full_address"),
        F.when(ok, _piece(2)).alias("categories"),
        F.when(~ok, F.format_string("expected 3 fields, found %d", n)).alias("reason"),
    )


def business(lines: DataFrame, exact: bool = True) -> DataFrame:
    return well_formed(check_business(lines, exact), "bid", "full_address", "categories")


# --- reviews: review_id::user_id::bid::stars ---------------------------------------

def check_reviews(lines: DataFrame, exact: bool = True, numeric_stars: bool = True) -> DataFrame:
    """Adds ``review_id``, ``user_id``, ``bid``, ``stars_text``, ``stars`` and ``reason``.

    ``exact`` requires exactly four fields (else four or more, first four used);
    ``numeric_stars`` also requires the fourth to be a decimal number.
    """
    n = F.col("_n")
    width_ok = (n == 4) if exact else (n >= 4)
    split = _split_once(lines, "::").withColumn("_stars", decimal_or_null(_piece(3)))
    stars = F.col("_stars")
    ok = width_ok & stars.isNotNull() if numeric_stars else width_ok
    reason = (
        F.when(~width_ok, F.format_string("expected 4 fields, found %d", n))
        .when(~ok, F.lit("stars is not a number"))
    )
    return split.select(
        "line",
        F.when(ok, _piece(0)).alias("review_id"),
        F.when(ok, _piece(1)).alias("user_id"),
        F.when(ok, _piece(2)).alias("bid"),
        F.when(ok, _piece(3)).alias("stars_text"),
        F.when(ok, stars).alias("stars"),
        reason.alias("reason"),
    )


def reviews(lines: DataFrame, exact: bool = True, numeric_stars: bool = True) -> DataFrame:
    """Review records: (review_id, user_id, bid, stars_text, stars)."""
    return well_formed(
        check_reviews(lines, exact, numeric_stars), "review_id", "user_id", "bid", "stars_text", "stars"
    )


# --- ratings: user_id::movie_id::rating::timestamp ---------------------------------

def check_ratings(lines: DataFrame) -> DataFrame:
    """Adds ``user_id`` int, ``movie_id`` int, ``rating`` double, ``ts`` bigint and ``reason``."""
    u, m, r, t = (_piece(i) for i in range(4))
    typed = _split_once(lines, "::").select(
        "line",
        "_n",
        F.when(u.rlike(INTEGER), u.try_cast("int")).alias("_u"),
        F.when(m.rlike(INTEGER), m.try_cast("int")).alias("_m"),
        decimal_or_null(r).alias("_r"),
        F.when(t.rlike(INTEGER), t.try_cast("bigint")).alias("_t"),
    )
    reason = (
        F.when(F.col("_n") != 4, F.format_string("expected 4 fields, found %d", F.col("_n")))
        .when(F.col("_u").isNull(), F.lit("user_id is not a 32-bit integer"))
        .when(F.col("_m").isNull(), F.lit("movie_id is not a 32-bit integer"))
        .when(F.col("_r").isNull(), F.lit("rating is not a number"))
        .when(F.col("_t").isNull(), F.lit("timestamp is not an integer"))
    )
    checked = typed.withColumn("reason", reason)
    ok = F.col("reason").isNull()
    return checked.select(
        "line",
        F.when(ok, F.col("_u")).alias("user_id"),
        F.when(ok, F.col("_m")).alias("movie_id"),
        F.when(ok, F.col("_r")).alias("rating"),
        F.when(ok, F.col("_t")).alias("ts"),
        "reason",
    )


def ratings(lines: DataFrame) -> DataFrame:
    return well_formed(check_ratings(lines), "user_id", "movie_id", "rating", "ts")


# --- item vectors: movie_id v1 v2 ... vN -------------------------------------------

def check_item_vectors(lines: DataFrame, dim: int = ITEM_DIM) -> DataFrame:
    """Adds ``movie_id`` and ``features`` array<double> of length ``dim``, and ``reason``."""
    split = _split_once(lines, " ").withColumn(
        "_v", F.transform(F.slice(F.col("_f"), 2, F.greatest(F.col("_n") - 1, F.lit(1))), decimal_or_null)
    )
    n_values = F.col("_n") - 1
    reason = (
        F.when(n_values != dim, F.format_string("expected %d values, found %d", F.lit(dim), n_values))
        .when(~F.forall("_v", lambda x: x.isNotNull()), F.lit("a value is not a number"))
    )
    checked = split.withColumn("reason", reason)
    ok = F.col("reason").isNull()
    return checked.select(
        "line",
        F.when(ok, _piece(0)).alias("movie_id"),
        F.when(ok, F.col("_v")).alias("features"),
        "reason",
    )


def item_vectors(lines: DataFrame, dim: int = ITEM_DIM) -> DataFrame:
    return well_formed(check_item_vectors(lines, dim), "movie_id", "features")


# --- movies: movie_id::title::genres -----------------------------------------------

def check_movies(lines: DataFrame) -> DataFrame:
    """Adds ``movie_id``, ``title``, ``genres`` (first three fields) and ``reason``."""
    n = F.col("_n")
    ok = n >= 3
    return _split_once(lines, "::").select(
        "line",
        F.when(ok, _piece(0)).alias("movie_id"),
        F.when(ok, _piece(1)).alias("title"),
        F.when(ok, _piece(2)).alias("genres"),
        F.when(~ok, F.format_string("expected at least 3 fields, found %d", n)).alias("reason"),
    )


def movies(lines: DataFrame) -> DataFrame:
    return well_formed(check_movies(lines), "movie_id", "title", "genres")


CHECKS = {
    "adjacency": (check_adjacency, ["uid", "friends"]),
    "users": (check_users, USER_FIELDS),
    "business": (check_business, ["bid", "full_address", "categories"]),
    "reviews": (check_reviews, ["review_id", "user_id", "bid", "stars"]),
    "ratings": (check_ratings, ["user_id", "movie_id", "rating", "ts"]),
    "item_vectors": (check_item_vectors, ["movie_id", "features"]),
    "movies": (check_movies, ["movie_id", "title", "genres"]),
}
