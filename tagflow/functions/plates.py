"""License plate normalization."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Legacy (ABC1234) and Mercosur (ABC1D23) plates.
_PLATE_PATTERN = r"\A[A-Za-z]{3}[0-9][A-Za-z0-9][0-9]{2}\z"


def normalize_plate(column: str) -> Column:
    """Uppercase a plate and remove spaces and hyphens; return null for placeholders and other invalid text.

    The format is validated before uppercasing, which could turn non-ASCII letters into ASCII ones.
    """
    stripped = F.replace(F.replace(column, F.lit(" ")), F.lit("-"))
    return F.when(stripped.rlike(_PLATE_PATTERN), F.upper(stripped))
