"""Column-level expression helpers.

Unless a module says otherwise, its functions take and return Spark SQL expression strings. They compose
like ordinary functions and can be passed directly to `selectExpr`, `where` or `expressions.named`.
"""
