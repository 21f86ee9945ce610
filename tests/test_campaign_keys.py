"""Campaign keys of fact rows, with a campaign list too long to broadcast."""

from __future__ import annotations

from partnerlens.operators import star


def test_long_campaign_list_gives_the_same_rows(spark, monkeypatch):
    clean = spark.range(500).selectExpr("id as source_row_id", "concat('c', if(id % 2 = 0, 0, id % 9)) as campaign", "id * 2 as clicks")
    campaigns = star.dim_campaign(clean)
    wanted = star.keyed_fact_rows(clean, campaigns)
    monkeypatch.setattr(star, "MAX_CAMPAIGNS", 3)
    found = star.keyed_fact_rows(clean, campaigns)
    assert found.columns == wanted.columns
    assert sorted(found.collect()) == sorted(wanted.collect()) and found.count() == 500
