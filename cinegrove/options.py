"""Configuration options for features, trees, data splits and experiments."""

from dataclasses import dataclass

TAG_MODES = ("none", "counted", "hashed")


def _require_at_least(options: object, **minimums: int) -> None:
    for name, minimum in minimums.items():
        if getattr(options, name) < minimum:
            raise ValueError(
                f"{name} must be at least {minimum}, not {getattr(options, name)}"
            )


@dataclass(frozen=True)
class FeatureOptions:
    """Options for building movie features.

    Attributes:
        tag_mode: ``none`` disables tag features. ``counted`` creates one feature per term in the
            top tags, and ``hashed`` hashes those terms into a fixed number of buckets. With tag
            features enabled, only tag events for the top tags count as activity.
        top_tags: Number of most frequent tags to keep.
        binned: Whether to replace the four activity statistics with two ordinal bins.
        hash_buckets: Number of buckets in the hashed tag vector.
    """

    tag_mode: str = "none"
    top_tags: int = 10
    binned: bool = False
    hash_buckets: int = 1024

    def __post_init__(self) -> None:
        if self.tag_mode not in TAG_MODES:
            raise ValueError(
                f"tag_mode must be one of {TAG_MODES}, not {self.tag_mode!r}"
            )
        _require_at_least(self, top_tags=1, hash_buckets=1)

    @property
    def with_tags(self) -> bool:
        """Whether counted or hashed tag features are enabled."""
        return self.tag_mode != "none"


@dataclass(frozen=True)
class TreeOptions:
    """Stopping criteria: maximum depth (the root is at 0) and minimum rows per leaf."""

    max_depth: int = 3
    min_leaf: int = 3

    def __post_init__(self) -> None:
        _require_at_least(self, max_depth=0, min_leaf=1)


@dataclass(frozen=True)
class SplitOptions:
    """Options for splitting movies into a holdout set and folds, deterministically by ``seed``."""

    holdout_share: float = 0.3
    folds: int = 5
    seed: int = 42

    def __post_init__(self) -> None:
        if not 0 < self.holdout_share < 1:
            raise ValueError(
                f"holdout_share must lie between 0 and 1, not {self.holdout_share}"
            )
        _require_at_least(self, folds=2)


@dataclass(frozen=True)
class ExperimentOptions:
    """Options for ``runs`` rounds of cross-validation and testing, each with a new holdout set."""

    features: FeatureOptions = FeatureOptions()
    tree: TreeOptions = TreeOptions()
    split: SplitOptions = SplitOptions()
    runs: int = 10

    def __post_init__(self) -> None:
        _require_at_least(self, runs=1)
