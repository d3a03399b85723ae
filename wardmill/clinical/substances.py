"""Classify diagnoses by substance using ICD-10 codes and description keywords."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, when

from wardmill.functions.rules import all_of, any_of


@dataclass(frozen=True)
class Substance:
    """A substance matched by ``code`` or any of ``words``; ``unless`` lists exclusion keywords."""

    name: str
    code: str | None = None
    words: tuple[str, ...] = ()
    unless: tuple[str, ...] = ()

    def indicated(self, codes: Column, description: Column) -> Column:
        """Whether the codes or description match. Checks against a null input evaluate to null."""
        conditions = [codes.contains(self.code)] if self.code else []
        conditions += [description.contains(word) for word in self.words]
        return all_of(
            [any_of(conditions), *[~description.contains(word) for word in self.unless]]
        )


# Description keywords that identify a substance more precisely than the diagnosis code.
OPIOID_WORDS = ("opiate", "opioid", "methadone", "heroin", "fentanyl")
METHAMPHETAMINE_WORDS = ("methamp",)

# ICD-10 categories F10 to F19, and methamphetamine, which has no category of its own.
ALCOHOL = Substance("alcohol", "F10")
OPIOID = Substance("opioid", "F11", words=OPIOID_WORDS)
NICOTINE = Substance("nicotine", "F17")
SUBSTANCES = (
    ALCOHOL,
    OPIOID,
    Substance("cannabis", "F12"),
    Substance("sedative", "F13"),
    Substance("cocaine", "F14"),
    Substance("other_stimulant", "F15", unless=METHAMPHETAMINE_WORDS),
    Substance("methamphetamine", words=METHAMPHETAMINE_WORDS),
    Substance("hallucinogen", "F16"),
    NICOTINE,
    Substance("inhalant", "F18"),
    Substance("other_psychoactive", "F19", unless=OPIOID_WORDS + METHAMPHETAMINE_WORDS),
)


def tag_substances(
    df: DataFrame,
    codes_col: str,
    description_col: str,
    substances: Sequence[Substance] = SUBSTANCES,
) -> DataFrame:
    """Explode each row into one row per matching substance, named in ``substance_type``."""
    tags = [
        when(s.indicated(col(codes_col), col(description_col)), s.name)
        for s in substances
    ]
    tagged = df.withColumn("substance_type", explode(array(*tags)))
    return tagged.where(col("substance_type").isNotNull())


def diagnosed_with(substance: Substance) -> Column:
    """Whether a diagnosis has a contact date and matches the substance."""
    matches_substance = substance.indicated(col("current_icd10_list"), col("dx_name"))
    return col("contact_date").isNotNull() & matches_substance
