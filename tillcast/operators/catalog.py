"""Sales records in line with the product master."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.sources.tables import SALES_COLUMNS


def code_key(code: Column | str) -> Column:
    """What two spellings of a product code share: no spaces around it, and A to Z in lower case.

    Other white space and other letters stay as they are, so the key depends on no locale.
    """
    return F.translate(F.trim(code), string.ascii_uppercase, string.ascii_lowercase)


def conform_to_catalog(sales: DataFrame, catalog: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Sales under the catalog's code, name and category, and the records that match no product, unchanged.

    Of several matching codes the smallest counts.  Where the catalog has no name or category, the
    record keeps its own.  Every record is in exactly one of the two tables, as often as before; one
    without a code matches nothing.
    """
    products = catalog.groupBy(code_key("sku_id").alias("_key")).agg(
        F.min(F.struct("sku_id", "sku_name", "category")).alias("_product")
    )
    keyed = sales.select(*SALES_COLUMNS, code_key("sku_id").alias("_key"))
    ours = {
        "sku_id": F.col("_product.sku_id"),
        "sku_name": F.coalesce("_product.sku_name", "sku_name"),
        "category": F.coalesce("_product.category", "category"),
    }
    matched = keyed.join(products, "_key").select(*(ours.get(c, F.col(c)).alias(c) for c in SALES_COLUMNS))
    return matched, keyed.join(products, "_key", "left_anti").select(*SALES_COLUMNS)
