"""High-frequency elements are looked up only for candidate pairs that may share them."""

from footfall.operators.overlap import SetIndex, Threshold
from tests.helpers import assert_same_rows, make_memberships


def test_prunes_candidate_pairs_with_different_frequent_elements(spark, monkeypatch):
    sets = {
        f"s{n}": {
            f"popular {n % 20}",
            f"rare {n // 20}",
            *(f"{n}-{k}" for k in range(25)),
        }
        for n in range(2000)
    }
    sets["twin"] = {"popular 0", "rare 0"}
    candidate_counts = []
    original_add_withheld = SetIndex._add_withheld

    def spy_add_withheld(self, threshold, candidates, totals):
        candidate_counts.append(candidates.count())
        return original_add_withheld(self, threshold, candidates, totals)

    monkeypatch.setattr(SetIndex, "_add_withheld", spy_add_withheld)
    pairs_df = SetIndex.of(make_memberships(spark, sets)).pairs(Threshold(common=2))
    assert_same_rows(pairs_df, [("s0", "twin", 27, 2, 2)])
    n_pairs_sharing_rare_element = 100 * (20 * 19 // 2)
    assert 0 < sum(candidate_counts) < n_pairs_sharing_rare_element / 4
