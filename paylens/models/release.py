"""Model releases: a tree ensemble or linear model with its serving metadata."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from paylens.domain import FORM_TITLES, SKILLS
from paylens.models import scoring
from paylens.models.comparison import Evaluation
from paylens.models.scoring import Predictor
from paylens.models.trees import Ensemble
from paylens.operators.categories import RuleSet
from paylens.operators.cleaning import FillValues
from paylens.operators.encoding import Encoding
from paylens.operators.features import FEATURE_COLUMNS, REPORT_FEATURES


@dataclass(frozen=True)
class Metadata:
    """A model's ID and name, test metrics at release, input features and form options."""

    model_id: int
    model_name: str
    intercept: float
    median_exp: float | None
    mae: float
    r2: float | None
    feature_columns: list[str]
    all_skills: list[str]
    job_titles: list[str]
    locations: list[str]
    education_levels: list[str]

    @property
    def class_options(self) -> dict[str, list[str]]:
        """The form options for each categorical column."""
        return {
            "job_title": self.job_titles,
            "location": self.locations,
            "education_level": self.education_levels,
        }


@dataclass(frozen=True)
class Release:
    """A model packaged for serving. ``round_nos`` holds the round numbers of its trees, if any."""

    metadata: Metadata
    predictor: Predictor
    round_nos: Sequence[int] = ()

    @property
    def trees(self) -> Ensemble:
        """The predictor as a tree ensemble. Raises ``ValueError`` for other model types."""
        if not isinstance(self.predictor, Ensemble):
            raise ValueError(f"Model {self.metadata.model_id} is not made of trees.")
        return self.predictor

    def transform(self, features_df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column to report features, without applying the prediction floor."""
        prediction = scoring.prediction(self.predictor, REPORT_FEATURES)
        return features_df.withColumn("prediction", prediction)


@dataclass(frozen=True)
class Preprocessing:
    """The fill values, category rules and encoding that turn raw reports into model features."""

    fills: FillValues
    rules: RuleSet
    encoding: Encoding


def _get_title_position(title: str) -> int:
    return FORM_TITLES.index(title) if title in FORM_TITLES else len(FORM_TITLES)


def create_release(
    name: str,
    evaluation: Evaluation,
    fill_values: FillValues,
    rules: RuleSet,
    model_id: int = 1,
) -> tuple[Release, Preprocessing]:
    """Package an evaluated model. Form options include every category the rules can produce."""
    predictor = evaluation.model.predictor
    metadata = Metadata(
        model_id=model_id,
        model_name=name,
        intercept=predictor.intercept,
        median_exp=fill_values.median_experience,
        mae=evaluation.mae,
        r2=evaluation.r2,
        feature_columns=list(FEATURE_COLUMNS),
        all_skills=list(SKILLS),
        job_titles=sorted(rules.classes("job_title"), key=_get_title_position),
        locations=rules.classes("location"),
        education_levels=rules.classes("education_level"),
    )
    tree_count = len(predictor.leaves) if isinstance(predictor, Ensemble) else 0
    release = Release(metadata, predictor, range(tree_count))
    return release, Preprocessing(fill_values, rules, evaluation.model.encoding)
