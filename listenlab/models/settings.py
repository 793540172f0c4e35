"""Training settings for the ensemble, saved along with the model."""

from collections.abc import Sequence
from dataclasses import dataclass

from listenlab.features import MODEL_FEATURES
from listenlab.functions.randomness import DEFAULT_SEED
from listenlab.models.splitting import TRAIN_FRACTION
from listenlab.validation import require_at_least


@dataclass(frozen=True)
class TrainingSettings:
    """The ensemble's features, target and base model hyperparameters.

    Both base models always use the full training set. Trees grow until their leaves are pure or
    they reach MLlib's maximum depth, so the forest size scales with the data. To limit it, lower
    ``max_depth`` or raise ``min_leaf_share``, the minimum fraction of rows per leaf.

    The network stops before ``max_iterations`` once its training loss has converged to within the
    relative ``tolerance``. Set it to 0 to run all iterations.

    The rows are split into ``fitting_tasks`` partitions, where 0 means one per cluster core. Small
    forests are bootstrapped per partition, so set it explicitly to get reproducible results across
    clusters.
    """

    features: Sequence[str] = MODEL_FEATURES
    target: str = "popularity"
    train_share: float = TRAIN_FRACTION
    seed: int = DEFAULT_SEED
    trees: int = 200
    max_depth: int = 30
    min_leaf_share: float = 0.0
    hidden_layers: Sequence[int] = (100, 50)
    max_iterations: int = 400
    tolerance: float = 0.01
    fitting_tasks: int = 0

    def __post_init__(self) -> None:
        require_at_least("the number of features", len(self.features), 1)
        require_at_least("max_iterations", self.max_iterations, 1)
        require_at_least("fitting_tasks", self.fitting_tasks, 0)


DEFAULT_TRAINING = TrainingSettings()
