"""ledgerflow: billing reports from folders of CSV and Excel transaction files, on Spark.

Layers: landing files -> staging snapshot -> refined table -> daily billing mart.
``functions`` holds column expressions, ``operators`` DataFrame operators,
``sources`` readers and writers, ``plans`` the jobs, ``streaming`` the
continuous versions of staging and billing.
"""
