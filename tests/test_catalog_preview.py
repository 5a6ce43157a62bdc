"""The catalogue's first look: few rows, typed columns, short text."""

from stratus.plans import catalog


def test_preview_shortens_text(spark, source_dir):
    typed, shown = catalog.typed_catalog(spark, source_dir), catalog.catalog_preview(spark, source_dir)
    assert shown.dtypes == typed.dtypes and shown.count() == 5
    texts = [v for row in shown.collect() for v in row if isinstance(v, str)]
    assert max(map(len, texts)) <= 30 and any(v.endswith("...") for v in texts)
