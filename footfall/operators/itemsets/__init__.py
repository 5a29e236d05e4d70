"""Frequent itemset mining, derived results such as association rules, and support counting."""
