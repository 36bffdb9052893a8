"""Product and category changes: creation, field patches, soft deletes and seeding."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pillbox.operators.common import stable_id
from pillbox.operators.scan import Scan, keyed_scan
from pillbox.sources.requests import field, has, nonempty, number, routed

PRODUCT_STATUSES = ["active", "inactive", "out_of_stock", "discontinued"]
PRODUCT_FIELDS = ["name", "category", "price", "stock", "status", "image_url", "description"]

# The shop's seed categories: (name, Myanmar name, description).
SEED_CATEGORIES = [
    ("Pain Relief", "နာကျင်မှု သက်သာရေး", "Pain relief medications"),
    ("Antibiotics", "ပိုးသတ်ဆေး", "Antibiotic medications"),
    ("Vitamins", "ဗီတာမင်", "Vitamin supplements"),
    ("Cold & Flu", "အအေးမိ နှင့် ဖျားနာ", "Cold and flu medications"),
    ("Digestive Health", "အစာခြေစနစ်", "Digestive system medications"),
    ("Heart Health", "နှလုံးကျန်းမာရေး", "Cardiovascular medications"),
    ("Diabetes", "ဆီးချိုရောဂါ", "Diabetes medications"),
    ("Baby Care", "ကလေးပစ္စည်း", "Baby care products"),
    ("Personal Care", "တစ်ကိုယ်ရေ စောင့်ရှောက်မှု", "Personal care items"),
]


def _typed(name: str, text):
    if name == "price":
        return number(text).try_cast("decimal(10,2)")
    if name == "stock":
        return number(text).try_cast("int")
    return text


def create_products(requests: DataFrame) -> DataFrame:
    """Products from creation requests with a name and a non-zero price; stock defaults to 0."""
    r = routed(requests, "products.create")
    price = number(field("price"))
    stock = number(field("stock"))
    error = (F.when(F.col("malformed"), F.lit("malformed_body"))
             .when(~nonempty(field("name")) | price.isNull() | (price == 0), F.lit("name_and_price_required")))
    r = r.select("seq", "received_at", error.alias("error"), field("name").alias("p_name"),
                 field("category").alias("p_category"), price.try_cast("decimal(10,2)").alias("p_price"),
                 F.when(stock.isNotNull() & (stock != 0), stock.try_cast("int")).otherwise(F.lit(0)).alias("p_stock"),
                 field("image_url").alias("image_url"), field("description").alias("description"))
    acc = F.col("error").isNull()
    return r.select("seq", acc.alias("accepted"), "error",
                    F.when(acc, F.col("p_name")).alias("name"), F.when(acc, F.col("p_category")).alias("category"),
                    F.when(acc, F.col("p_price")).alias("price"), F.when(acc, F.col("p_stock")).alias("stock"),
                    F.when(acc, F.lit("active")).alias("status"),
                    F.when(acc, stable_id("product", F.col("seq"))).alias("product_id"),
                    "received_at", "image_url", "description")


CREATE_PRODUCTS_COLUMNS = ["seq", "accepted", "error", "name", "category", "price", "stock", "status"]


def _product_requests(requests: DataFrame, products: DataFrame, route: str) -> DataFrame:
    state = products.select(F.col("id").alias("target_id"), F.lit(True).alias("found"),
                            F.col("status").alias("stored_status"))
    return routed(requests, route).join(state, "target_id", "left")


def update_products(requests: DataFrame, products: DataFrame) -> DataFrame:
    """Field-by-field patches: the last accepted request that sets a field wins; others keep theirs.

    Each field is an aggregate (``max_by`` over the requests that set it), so a
    product patched very often still folds map-side.
    """
    r = _product_requests(requests, products, "products.update")
    error = (F.when(F.col("malformed"), F.lit("malformed_body"))
             .when(F.col("found").isNull(), F.lit("not_found"))
             .when(has("status") & ~F.coalesce(field("status").isin(*PRODUCT_STATUSES), F.lit(False)),
                   F.lit("invalid_status")))
    acc = r.where(error.isNull())
    aggs = [F.max_by(F.when(has(f), F.struct(_typed(f, field(f)).alias("v"))), F.when(has(f), F.col("seq")))
            .alias(f"set_{f}") for f in PRODUCT_FIELDS]
    patched = acc.groupBy(F.col("target_id").alias("id")).agg(
        *aggs, F.max_by("received_at", "seq").alias("updated_at"))
    stored = products.select("id", *PRODUCT_FIELDS)
    out = patched.join(stored, "id")
    return out.select("id", *[F.when(F.col(f"set_{f}").isNull(), F.col(f)).otherwise(F.col(f"set_{f}.v")).alias(f)
                              for f in PRODUCT_FIELDS], "updated_at")


def product_update_rejects(requests: DataFrame, products: DataFrame) -> DataFrame:
    r = _product_requests(requests, products, "products.update")
    error = (F.when(F.col("malformed"), F.lit("malformed_body"))
             .when(F.col("found").isNull(), F.lit("not_found"))
             .when(has("status") & ~F.coalesce(field("status").isin(*PRODUCT_STATUSES), F.lit(False)),
                   F.lit("invalid_status")))
    return r.select("seq", F.col("target_id").alias("product_id"), error.alias("error")).where(
        F.col("error").isNotNull())


def deactivate_products(requests: DataFrame, products: DataFrame) -> DataFrame:
    """Soft deletes: status becomes 'inactive'; the previous status is the one just before."""
    r = _product_requests(requests, products, "products.delete")
    r = r.withColumn("accepted", F.col("found").isNotNull())
    r = keyed_scan(r, "target_id", "seq", [Scan("_before", F.when(F.col("accepted"), F.lit(1)), "max",
                                                inclusive=False)])
    prev = F.when(F.col("_before").isNull(), F.col("stored_status")).otherwise(F.lit("inactive"))
    return r.select("seq", F.col("target_id").alias("product_id"), "accepted",
                    F.when(~F.col("accepted"), F.lit("not_found")).alias("error"),
                    F.when(F.col("accepted"), prev).alias("previous_status"), "received_at")


DEACTIVATE_PRODUCTS_COLUMNS = ["seq", "product_id", "accepted", "error", "previous_status"]


def seed_reference_rows(categories: DataFrame, seeds=None) -> DataFrame:
    """Seed categories whose names are not stored yet (a repeated seed name is inserted once)."""
    spark = categories.sparkSession
    rows = seeds if seeds is not None else SEED_CATEGORIES
    seed = spark.createDataFrame(rows, "name string, name_myanmar string, description string")
    first = seed.dropDuplicates(["name"])
    return (first.join(categories.select("name"), "name", "left_anti")
            .select("name", "name_myanmar", "description", F.lit("active").alias("status"),
                    F.lit(0).alias("sort_order")))


def seeded_category_rows(new_rows: DataFrame, as_of) -> DataFrame:
    """Seed output as category rows (snapshot layout) with deterministic ids."""
    ts = F.lit(as_of).cast("timestamp")
    return new_rows.select(stable_id("category", F.col("name")).alias("id"), "name", "name_myanmar",
                           "description", F.lit(None).cast("string").alias("parent_id"),
                           F.col("sort_order").cast("int"), "status", ts.alias("created_at"),
                           ts.alias("updated_at"))
