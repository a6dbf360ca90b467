"""MLlib interoperability: build the linear yield model as a pipeline and import fitted pipelines."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression

from furrow.models.linear import KEEP_UNSEEN, REFUSE_UNSEEN, ModelSpec, YieldModel
from furrow.models.moments import CROP_INDEX
from furrow.models.regression import LABEL

# Vector columns added by the fitted pipeline's transform().
_RAW_FEATURES = "raw_features"
_SCALED_FEATURES = "features"


def build_mllib_pipeline(spec: ModelSpec) -> Pipeline:
    """Build a pipeline that fits the same model as `fit_model`, using a separate scan for each stage."""
    return Pipeline().setStages(
        [
            StringIndexer(
                inputCol="crop", outputCol=CROP_INDEX, handleInvalid=spec.unseen_crops
            ),
            VectorAssembler(inputCols=list(spec.features), outputCol=_RAW_FEATURES),
            StandardScaler(
                inputCol=_RAW_FEATURES, outputCol=_SCALED_FEATURES, withMean=True
            ),
            LinearRegression(featuresCol=_SCALED_FEATURES, labelCol=LABEL),
        ]
    )


def from_mllib(pipeline_model: PipelineModel, model_name: str) -> YieldModel:
    """Build a `YieldModel` from fitted indexer, assembler, scaler and linear regression stages."""
    indexer, assembler, scaler, regression = pipeline_model.stages
    features = assembler.getInputCols()
    return YieldModel(
        crop_labels=list(indexer.labels),
        feature_names=[
            CROP_INDEX if name == indexer.getOutputCol() else name for name in features
        ],
        means=(
            scaler.mean.toArray().tolist()
            if scaler.getWithMean()
            else [0.0] * len(features)
        ),
        stds=(
            scaler.std.toArray().tolist()
            if scaler.getWithStd()
            else [1.0] * len(features)
        ),
        coefficients=regression.coefficients.toArray().tolist(),
        intercept=regression.intercept,
        model_name=model_name,
        unseen_crops=(
            KEEP_UNSEEN if indexer.getHandleInvalid() == KEEP_UNSEEN else REFUSE_UNSEEN
        ),
    )
