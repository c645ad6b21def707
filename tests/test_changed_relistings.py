"""Changed relistings planted among the listings of the catalogue."""

from __future__ import annotations

from pyspark.sql import functions as F

from resalytics.plans.changed_relistings import changed_relistings
from resalytics.session import materialize
from resalytics.sources.tables import Tables
from tests.rows import listing, table


def test_planted_relistings_are_found(spark, sf01):
    products = Tables(spark, sf01).products
    # Made up for the test: every twentieth listing with a size comes again, cheaper or under another title.
    chosen = products.where("product_height IS NOT NULL AND color_id IS NOT NULL AND crc32(sku) % 20 = 0")
    cheaper = F.expr("crc32(sku) % 40 = 0")
    again = chosen.select(
        *[F.col(c) for c in products.columns if c not in ("sku", "created_at", "price_value_eur", "slug_fr")],
        F.concat(F.lit("again-"), "sku").alias("sku"),
        (F.col("created_at") + F.expr("INTERVAL 9 HOURS")).alias("created_at"),
        F.when(cheaper, F.col("price_value_eur") * 0.8 + 1).otherwise(F.col("price_value_eur")).cast("decimal(18,2)").alias("price_value_eur"),
        F.when(cheaper, F.col("slug_fr")).otherwise(F.concat("slug_fr", F.lit("-bon-etat"))).alias("slug_fr"),
    )
    planted = {(r.sku, f"again-{r.sku}") for r in chosen.select("sku").collect()}
    rows = changed_relistings(products.unionByName(again), reuse=materialize).collect()
    found = {(r.sku, r.sku_reposted) for r in rows}
    assert len(planted) > 50 and len(found) == len(rows)
    assert len(found & planted) >= 0.95 * len(planted)
    # An exact relisting of a planted object is one object with it, too.
    wrong = [pair for pair in found - planted if not any(sku.startswith("again-") for sku in pair)]
    assert len(wrong) <= 0.05 * len(found)
    assert all(r.price_changed != r.title_changed for r in rows if (r.sku, r.sku_reposted) in planted)


def test_nothing_to_compare(spark):
    assert changed_relistings(table(spark, "products")).collect() == []
    assert changed_relistings(table(spark, "products", listing(1), listing(2, seller_id=None))).collect() == []
