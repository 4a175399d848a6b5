"""Normalisation functions for names and labels."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from tillflow.functions.names import ColumnOrName

# Legal-form suffixes of trading names, which don't help distinguish businesses.
LEGAL_FORMS = ("co", "corp", "gmbh", "inc", "limited", "llc", "ltd", "plc")


def normalize_nfc(text: ColumnOrName) -> Column:
    """Normalise text to Unicode NFC. Uses a pandas UDF because Spark has no built-in for this."""

    @F.pandas_udf("string")
    def nfc(values: pd.Series) -> pd.Series:
        return values.astype("string").str.normalize("NFC")

    return nfc(text)


def normal_name(name: ColumnOrName) -> Column:
    """Normalise a name to lowercase NFC, collapse repeated spaces and trim it."""
    return F.trim(F.regexp_replace(F.lower(normalize_nfc(name)), " {2,}", " "))


def core_name(name: ColumnOrName) -> Column:
    """Apply ``normal_name`` and strip punctuation and legal suffixes; return null if empty."""
    words = F.trim(F.regexp_replace(normal_name(name), r"[^\p{L}\p{M}\p{N}]+", " "))
    return F.nullif(
        F.regexp_replace(words, f"( ({'|'.join(LEGAL_FORMS)}))+$", ""), F.lit("")
    )


def clean_label(label: ColumnOrName) -> Column:
    """Trim and lowercase a label, such as a category; return null if empty."""
    return F.nullif(F.lower(F.trim(label)), F.lit(""))
