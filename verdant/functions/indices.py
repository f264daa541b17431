"""Spectral vegetation and water indices as Column expressions.

Bands are the stored integers, unscaled, in double arithmetic.  A NULL band or
a zero denominator gives NULL for that index only (``try_divide``), so one bad
pixel never fails a job under ANSI mode.  ``band_scale`` multiplies the bands
first; 1e-4 turns surface-reflectance integers into reflectance, which is the
physically meaningful input for EVI and SAVI.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _band(c, band_scale: float) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    col = col.cast("double")
    return col if band_scale == 1 else col * F.lit(float(band_scale))


def normalized_difference(a, b, band_scale: float = 1.0) -> Column:
    """(a - b) / (a + b)."""
    a, b = _band(a, band_scale), _band(b, band_scale)
    return F.try_divide(a - b, a + b)


def ndvi(b8="b8", b4="b4", band_scale: float = 1.0) -> Column:
    """Normalized difference vegetation index, (B8 - B4) / (B8 + B4)."""
    return normalized_difference(b8, b4, band_scale)


def ndwi(b3="b3", b8="b8", band_scale: float = 1.0) -> Column:
    """Normalized difference water index (green/NIR form), (B3 - B8) / (B3 + B8)."""
    return normalized_difference(b3, b8, band_scale)


def evi(b8="b8", b4="b4", b2="b2", band_scale: float = 1.0) -> Column:
    """Enhanced vegetation index, 2.5 (B8 - B4) / (B8 + 6 B4 - 7.5 B2 + 1)."""
    nir, red, blue = (_band(x, band_scale) for x in (b8, b4, b2))
    return F.lit(2.5) * F.try_divide(nir - red, nir + F.lit(6.0) * red
                                     - F.lit(7.5) * blue + F.lit(1.0))


def savi(b8="b8", b4="b4", band_scale: float = 1.0) -> Column:
    """Soil-adjusted vegetation index, 1.5 (B8 - B4) / (B8 + B4 + 0.5)."""
    nir, red = _band(b8, band_scale), _band(b4, band_scale)
    return F.lit(1.5) * F.try_divide(nir - red, nir + red + F.lit(0.5))


def ndre(b8="b8", b5="b5", band_scale: float = 1.0) -> Column:
    """Normalized difference red-edge index, (B8 - B5) / (B8 + B5)."""
    return normalized_difference(b8, b5, band_scale)


def with_indices(df, band_scale: float = 1.0, prefix: str = ""):
    """Add ``ndvi, ndwi, evi, savi`` computed from columns ``b2, b3, b4, b8``."""
    return df.withColumns({
        f"{prefix}ndvi": ndvi(band_scale=band_scale),
        f"{prefix}ndwi": ndwi(band_scale=band_scale),
        f"{prefix}evi": evi(band_scale=band_scale),
        f"{prefix}savi": savi(band_scale=band_scale),
    })
