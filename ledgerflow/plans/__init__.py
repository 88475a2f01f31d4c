"""Jobs built from the operators; every ``run_*`` function takes (spark, data_dir)."""
