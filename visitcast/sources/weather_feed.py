"""Forecast API calls and their items.

Items arrive as text; typing uses ``try_cast`` so blanks and junk become
NULL.  The representative reading of a call is its last item by position.
"""

from pyspark.sql import DataFrame, functions as F

from visitcast.functions import last_item, parse_tm, payload_items, to_double, to_int, whole_json
from visitcast.operators.sizing import join_few
from visitcast.schemas import WEATHER_COLUMNS

OK, EMPTY, FAILED = "ok", "empty", "failed"

TYPED_COLUMNS = ["request_id", "course_id", "item_no", "tm", "thema",
                 "courseAreaId", "spotName", "spotAreaName", "th3", "ws",
                 "sky", "rhm", "pop"]


def type_items(items: DataFrame) -> DataFrame:
    """Typed forecast items: time parsed as wall clock, measures as numbers."""
    return items.select(
        "request_id", "course_id", "item_no", parse_tm("tm").alias("tm"),
        "thema", "courseAreaId", "spotName", "spotAreaName",
        to_double("th3").alias("th3"), to_double("ws").alias("ws"),
        to_int("sky").alias("sky"), to_int("rhm").alias("rhm"),
        to_int("pop").alias("pop"))


def items_per_request(items: DataFrame) -> DataFrame:
    return items.groupBy("request_id").agg(F.count(F.lit(1)).alias("items"))


def request_outcomes(requests: DataFrame, items: DataFrame) -> DataFrame:
    """Outcome of every call: failed (no 200), empty (200, no items) or ok."""
    r = requests.join(items_per_request(items), "request_id", "left") \
        .withColumn("items", F.coalesce("items", F.lit(0)).cast("long"))
    outcome = (F.when(F.col("http_status").isNull() | (F.col("http_status") != 200), FAILED)
               .when(F.col("items") == 0, EMPTY).otherwise(OK))
    return r.select("request_id", "course_id", "run_date", "items",
                    outcome.alias("outcome"))


def last_items(requests: DataFrame, items: DataFrame) -> DataFrame:
    """The item with the largest item_no of every successful call, typed.

    The numbers alone are compared first, which needs no sorting; only the last
    items, and copies of them, are then read whole and grouped."""
    fields = [c for c in TYPED_COLUMNS if c not in ("request_id", "course_id", "item_no")]
    ok = requests.where(F.col("http_status") == 200).select("request_id", "run_date")
    ends = items.groupBy("request_id").agg(F.max("item_no").alias("end")).withColumnRenamed("request_id", "call") \
        .join(ok.select(F.col("request_id").alias("call")), "call", "left_semi")
    ending = (F.col("request_id") == F.col("call")) & F.col("item_no").eqNullSafe(F.col("end"))
    last = join_few(items, ends, ending, "left_semi", bound=ok).groupBy("request_id").agg(
        F.max_by(F.struct(*fields), "item_no").alias("it"))
    typed = type_items(last.select("request_id", F.lit(None).cast("int").alias("course_id"),
                                   F.lit(None).cast("int").alias("item_no"), "it.*"))
    return ok.join(typed, "request_id").select("request_id", "run_date", *WEATHER_COLUMNS)


# Fields of one forecast item as the API sends them (all text).
ITEM_FIELDS = ["tm", "thema", "courseAreaId", "spotName", "spotAreaName", "th3", "ws", "sky",
               "rhm", "pop"]
_ITEM = "STRUCT<" + ", ".join(f"{f}: STRING" for f in ITEM_FIELDS) + ">"


def response_items(responses: DataFrame) -> DataFrame:
    """Explode raw forecast responses (one row per call with its JSON body)
    into items with their 1-based position."""
    return responses.select("course_id", "run_date", "http_status",
                            F.posexplode(payload_items("body", _ITEM)).alias("pos", "it")) \
        .select("course_id", "run_date", (F.col("pos") + 1).alias("item_no"), "it.*")


def last_items_of_responses(responses: DataFrame) -> DataFrame:
    """The last item by position of every successful response, typed; calls
    that failed or returned no items give nothing."""
    last = responses.where(F.col("http_status") == 200) \
        .select("course_id", "run_date", last_item(payload_items("body", _ITEM)).alias("it")) \
        .where(F.col("it").isNotNull()).select("course_id", "run_date", "it.*")
    return last.select(
        "course_id", "run_date", parse_tm("tm").alias("tm"), "thema", "courseAreaId", "spotName",
        "spotAreaName", to_double("th3").alias("th3"), to_double("ws").alias("ws"),
        to_int("sky").alias("sky"), to_int("rhm").alias("rhm"), to_int("pop").alias("pop"))


# Why a call is not complete.
NOT_JSON, NO_ITEMS, LOST_PAGE, WRONG_COUNT = "not_json", "no_items", "lost_page", "wrong_count"
_ANSWER = "STRUCT<response: STRUCT<body: STRUCT<totalCount: STRING, items: STRUCT<item: STRING>>>>"


def judge_calls(pages: DataFrame) -> DataFrame:
    """One row per forecast call, from its raw pages: ``request_id``,
    ``course_id``, ``run_date`` and ``base_time`` of page 1, ``items`` received,
    ``it``, the last item of the last page, and ``reason``: NULL if the call is
    complete, else why not.

    A complete call has every page from 1 on, each a success with one valid
    JSON value and a list of items, and as many items as page 1 announces.
    Pages are reduced to counts and one item before they are gathered by
    call, so a call of any number of pages costs one small row a page.
    """
    whole = whole_json("body")
    body = F.from_json(whole, _ANSWER)["response"]["body"]
    listed = F.when(body["items"]["item"].rlike(r"^\s*\["), F.from_json(body["items"]["item"], f"ARRAY<{_ITEM}>"))
    page = pages.dropDuplicates(["request_id", "page_no"]).select(
        "request_id", "page_no", F.struct("course_id", "run_date", "base_time").alias("call"),
        (F.coalesce(F.col("http_status") != 200, F.lit(True))).alias("failed"), whole.isNull().alias("broken"),
        body["totalCount"].try_cast("bigint").alias("total"), F.coalesce(F.size(listed), F.lit(0)).alias("n"),
        last_item(listed).alias("it"))
    first = F.col("page_no") == 1
    call = page.groupBy("request_id").agg(
        F.max(F.when(first, F.col("call"))).alias("call"), F.max(F.when(first, F.col("total"))).alias("total"),
        F.count(F.lit(1)).alias("pages"), F.min("page_no").alias("low"), F.max("page_no").alias("high"),
        F.bool_or("failed").alias("failed"), F.bool_or("broken").alias("broken"), F.min("n").alias("least"),
        F.sum("n").cast("bigint").alias("items"), F.max_by("it", "page_no").alias("it"))
    reason = (F.when(F.col("failed"), FAILED).when(F.col("broken"), NOT_JSON)
              .when((F.col("low") != 1) | (F.col("high") != F.col("pages")), LOST_PAGE)
              .when(F.col("least") == 0, NO_ITEMS)
              .when(F.col("total").isNull() | (F.col("total") != F.col("items")), WRONG_COUNT))
    return call.select("request_id", "call.*", "items", "it", reason.alias("reason"))


def _whole_number(text) -> F.Column:
    return F.coalesce(to_int(text), to_double(text).try_cast("int"))


def typed_readings(calls: DataFrame, *keys: str) -> DataFrame:
    """``keys`` and the typed last item of every complete call."""
    return calls.where(F.col("reason").isNull()).select(*keys, "it.*").select(
        *keys, parse_tm("tm").alias("tm"), "thema", "courseAreaId", "spotName", "spotAreaName",
        to_double("th3").alias("th3"), to_double("ws").alias("ws"), _whole_number(F.col("sky")).alias("sky"),
        _whole_number(F.col("rhm")).alias("rhm"), _whole_number(F.col("pop")).alias("pop"))
