"""DataFrame -> DataFrame operators of the pricing domain.

All operators are lazy and use built-in Spark expressions only. Wherever sale
lines or quotes meet the catalog, they are first aggregated to one row per
product (Spark's partial aggregation combines a hot product on the map side),
so no join ever multiplies raw rows by a product's quote or catalog count.
"""
