"""Analytics layer: data marts by region, sex, age and month, plus burden tiers and KPIs."""
