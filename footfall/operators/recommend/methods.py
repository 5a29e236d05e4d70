"""Registry of prediction methods. Each takes ratings and returns a model with ``predict``."""

from footfall.operators.recommend.factors import FactorTrainer
from footfall.operators.recommend.neighbourhood import NeighbourhoodModel

METHODS = {
    "latent_factor": lambda ratings: FactorTrainer(ratings).fit(),
    "user_based": lambda ratings: NeighbourhoodModel.fit(ratings, "user"),
    "item_based": lambda ratings: NeighbourhoodModel.fit(ratings, "business"),
}
