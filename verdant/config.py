"""Default parameters of the crop-monitoring jobs.

Values that define results (thresholds, weights, window sizes) are kept here
together so that a job can be re-run with other settings by passing a modified
copy of :data:`DEFAULTS`.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Spectral indices carried through the series jobs, in output order.
INDICES = ("ndvi", "ndwi", "evi", "savi")

# Raw band columns of a point export or pixel table, in output order.
BANDS = ("b2", "b3", "b4", "b8", "b11", "b12")

# Stress classes and their integer codes.
STRESS_CODES = {"HEALTHY": 0, "MILD_STRESS": 1, "STRESSED": 2}

# Leaf-disease classes of the image models.
LEAF_CLASSES = ("Early_Blight", "Late_Blight", "Healthy")

# The seventeen model features, in the fixed order the models expect.
MODEL_FEATURES = (
    "ndvi_max", "ndvi_min", "ndvi_mean", "ndvi_std", "ndvi_range",
    "ndvi_max_decline", "ndvi_recovery", "ndvi_below_thresh",
    "ndwi_mean", "ndwi_min", "ndwi_stress_fraction",
    "evi_mean", "evi_max", "savi_mean", "savi_max",
    "ndvi_ndwi_corr", "dual_stress_fraction",
)

# All nineteen site features (model features plus peak timing and EVI spread),
# in the order of the exported feature table.
SITE_FEATURES = (
    "ndvi_max", "ndvi_min", "ndvi_mean", "ndvi_std", "ndvi_range",
    "ndvi_max_decline", "ndvi_recovery", "ndvi_below_thresh", "peak_timing",
    "ndwi_mean", "ndwi_min", "ndwi_stress_fraction",
    "evi_mean", "evi_max", "evi_std", "savi_mean", "savi_max",
    "ndvi_ndwi_corr", "dual_stress_fraction",
)

# Weights of the cluster health score, applied to standardized centre values.
HEALTH_WEIGHTS = {
    "ndvi_mean": 0.5,
    "savi_mean": 0.1,
    "evi_mean": 0.2,
    "ndwi_mean": 0.2,
    "ndwi_stress_fraction": -0.3,
    "dual_stress_fraction": -0.4,
}

# Savitzky-Golay weights (window 5, polynomial order 2), each row divided by 35:
# position 0, position 1, interior, position n-2, position n-1.
SAVGOL_5_2 = {
    "first": (31, 9, -3, -5, 3),
    "second": (9, 13, 12, 6, -5),
    "centre": (-3, 12, 17, 12, -3),
    "penultimate": (-5, 6, 12, 13, 9),
    "last": (3, -5, -3, 9, 31),
}
SAVGOL_5_2_NORM = 35.0


@dataclass(frozen=True)
class Settings:
    """Tunable parameters of the monitoring jobs."""

    min_obs: int = 10                 # minimum dates per usable site
    min_valid_to_fill: int = 3        # minimum valid values before fill and smoothing
    ndvi_stress: float = 0.35         # NDVI below this counts as stressed
    ndwi_stress: float = 0.0          # NDWI below this counts as water stressed
    season_threshold: float = 0.3     # smoothed NDVI above this is in season
    constant_eps: float = 1e-12       # deviations below this count as zero
    lookback_days: int = 100          # trailing window of a refresh
    cloud_limit: float = 20.0         # scenes must be strictly below this cloud %
    sample_radius_m: float = 50.0     # pixels within this distance feed a point
    earth_radius_m: float = 6_371_000.0
    seed: int = 42
    n_clusters: int = 3
    kmeans_restarts: int = 20
    kmeans_max_iter: int = 500
    forest_trees: int = 200
    forest_depth: int = 8
    cv_folds: int = 5
    review_threshold: float = 0.5
    health_weights: dict = field(default_factory=lambda: dict(HEALTH_WEIGHTS))


DEFAULTS = Settings()
