"""Baseline model: logistic regression with balanced class weights and an L2 penalty."""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, exp, lit

from dealsieve.features import CATEGORICAL_FEATURES, LABEL, NUMERIC_FEATURES
from dealsieve.models.training_set import TrainingSet
from dealsieve.operators.encoding import Encoder
from dealsieve.operators.ordering import with_row_number
from dealsieve.operators.splits import balanced_class_weight
from dealsieve.session import create_local_dataframe
from dealsieve.sources import storage
from dealsieve.sources.output import Output

COEFFICIENTS_SCHEMA = "input_name string, coefficient double, size_rank int"

# A feature's one-hot columns are collinear with the intercept, so the objective is nearly flat in that
# direction. MLlib's default tolerance would stop before those coefficients converge.
TOLERANCE = 1e-9


@dataclass(frozen=True)
class Logistic:
    """A logistic regression model fitted on encoded features."""

    model: LogisticRegressionModel

    def score(self, df: DataFrame, encoder: Encoder, output_col: str) -> DataFrame:
        """Add the probability of label 1 as `output_col`. Column expressions avoid MLlib's per-row vector overhead."""
        coefficients_df = self._named(df.sparkSession, encoder)
        scored_df = encoder.impute(df)
        numeric_coefficients = self.model.coefficients.toArray()[
            : len(NUMERIC_FEATURES)
        ].tolist()
        terms = [
            col(name) * value
            for name, value in zip(NUMERIC_FEATURES, numeric_coefficients, strict=True)
        ]
        for name in CATEGORICAL_FEATURES:
            lookup_df = coefficients_df.filter(f"feature = '{name}'").selectExpr(
                f"category AS {name}", f"value AS _{name}_term"
            )
            scored_df = encoder.layout.part(lookup_df).attach(scored_df, name)
            terms.append(coalesce(f"_{name}_term", lit(0.0)))
        probability = 1 - 1 / (1 + exp(sum(terms) + self.model.intercept))
        return scored_df.withColumn(output_col, probability).selectExpr(
            *df.columns, output_col
        )

    def coefficients(self, spark: SparkSession, encoder: Encoder) -> DataFrame:
        """Return each unscaled input's coefficient, ranked by magnitude, plus the unranked intercept."""
        coefficients_df = self._named(spark, encoder)
        ranked_df = with_row_number(
            coefficients_df.select("input_name", "value"),
            [],
            [-F.abs("value"), "input_name"],
            "size_rank",
        )
        intercept_df = create_local_dataframe(
            spark, [("intercept", self.model.intercept, None)], COEFFICIENTS_SCHEMA
        )
        return ranked_df.selectExpr(
            "input_name", "value AS coefficient", "int(size_rank) AS size_rank"
        ).union(intercept_df)

    def save(self, output: Output, run_id: str) -> None:
        """Save the model in MLlib's native format, which does not store the run ID."""
        self.model.write().overwrite().save(output.path("regression"))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Logistic":
        """Load a model saved in `folder`."""
        return cls(
            LogisticRegressionModel.read()
            .session(spark)
            .load(storage.join(folder, "regression"))
        )

    def _named(self, spark: SparkSession, encoder: Encoder) -> DataFrame:
        """Return the encoder's layout with each input's coefficient joined as `value`."""
        values = enumerate(self.model.coefficients.toArray().tolist())
        return encoder.layout.table.join(
            create_local_dataframe(spark, values, "input_index int, value double"),
            "input_index",
        )


@dataclass(frozen=True)
class LogisticSettings:
    """Hyperparameters for minimizing the summed weighted log loss plus `penalty` times half the squared L2 norm."""

    penalty: float = 1.0
    max_iter: int = 1000

    model_type = "Logistic Regression"

    def params(self) -> dict[str, object]:
        """Return the hyperparameters to log with a run."""
        return {
            "class_weight": "balanced",
            "l2_penalty": self.penalty,
            "max_iter": self.max_iter,
            "solver": "lbfgs",
        }

    def fit(self, training: TrainingSet) -> Logistic:
        """Fit on the cluster. MLlib averages the loss over rows, so the penalty is divided by the row count."""
        estimator = LogisticRegression(
            labelCol=LABEL,
            weightCol="weight",
            probabilityCol="_probabilities",
            predictionCol="",
            rawPredictionCol="",
            family="binomial",
            regParam=self.penalty / training.encoder.n_rows,
            standardization=False,
            maxIter=self.max_iter,
            tol=TOLERANCE,
        )
        weighted_df = training.matrix.withColumn(
            "weight", balanced_class_weight(training.label_counts)
        )
        return Logistic(estimator.fit(training.encoder.with_vector(weighted_df)))
