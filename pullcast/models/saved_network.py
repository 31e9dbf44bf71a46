"""Save and load neural networks as tables, and use them for batch scoring.

``model_weights`` has one row per unit; its layer names and shapes are sufficient to rebuild the network.
``model_statistics``, in the same folder, holds the medians, means and scales used to preprocess the inputs.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import arrow_udf, expr

from pullcast.errors import InputError, ModelError
from pullcast.models.blocks import assemble_values, to_matrix
from pullcast.models.network import HEAD_OUTPUTS, Architecture, Network
from pullcast.operators.preparation import STATISTICS_SCHEMA, apply_statistics
from pullcast.operators.splitting import get_test_rows
from pullcast.sources import files
from pullcast.sources.literals import create_small_df
from pullcast.sources.publishing import publish_tables
from pullcast.sources.schemas import TABLE_SCHEMAS, to_ddl
from pullcast.sources.tables import read_table

# The network is serialised to every task, so larger models are rejected.
MAX_PARAMETERS = 10_000_000


def save_network(model_dir: str, network: Network, statistics: DataFrame) -> None:
    """Save a network and its preprocessing statistics to ``model_dir``, overwriting any existing model."""
    unit_rows = [
        (name, unit, float(bias), weights.tolist())
        for name, layer in network.layers.items()
        for unit, (weights, bias) in enumerate(zip(*layer))
    ]
    weights_df = create_small_df(
        statistics.sparkSession, unit_rows, to_ddl(TABLE_SCHEMAS["model_weights"])
    )
    save_model(model_dir, {"model_weights": weights_df.coalesce(1)}, statistics)


def save_model(
    model_dir: str, tables: Mapping[str, DataFrame], statistics: DataFrame
) -> None:
    """Save a model's named ``tables`` and its ``statistics``. A failed write leaves the existing model intact."""
    all_tables = {**tables, "model_statistics": statistics.coalesce(1)}
    publish_tables(
        {f"{model_dir}/{name}.parquet": df for name, df in all_tables.items()}
    )


def save_statistics(model_dir: str, statistics: DataFrame) -> None:
    save_model(model_dir, {}, statistics)


def load_network(
    spark: SparkSession, model_dir: str, num_inputs: int, heads: Sequence[str]
) -> Network:
    """Load the network in ``model_dir``, validating that it has ``num_inputs`` inputs and exactly these ``heads``."""
    try:
        weights_df = read_table(spark, model_dir, "model_weights").select(
            *TABLE_SCHEMAS["model_weights"]
        )
    except InputError as error:
        raise ModelError(
            f"There is no saved model in {model_dir}; train one first. {error}"
        ) from None
    num_params = (
        weights_df.agg(expr("sum(coalesce(array_size(weights), 0) + 1)")).first()[0]
        or 0
    )
    if not 0 < num_params <= MAX_PARAMETERS:
        raise ModelError(
            f"The saved model in {model_dir} has {num_params} parameters, not 1 to {MAX_PARAMETERS}."
        )
    units_by_layer: dict[str, list[Row]] = defaultdict(list)
    for unit in weights_df.collect():
        if None in (*unit, *(unit.weights or ())):
            raise ModelError(f"The saved model in {model_dir} holds null values.")
        units_by_layer[unit.layer].append(unit)

    architecture = _infer_architecture(units_by_layer, heads)
    shapes = architecture.shapes(num_inputs)
    if units_by_layer.keys() != shapes.keys():
        raise ModelError(
            f"The saved model in {model_dir} has the layers {sorted(units_by_layer)}, not {sorted(shapes)}."
        )
    network = Network(architecture, num_inputs)
    for name, (num_units, fan_in) in shapes.items():
        layer_rows = sorted(units_by_layer[name])
        if [(row.unit, len(row.weights)) for row in layer_rows] != [
            (unit, fan_in) for unit in range(num_units)
        ]:
            raise ModelError(
                f"For {num_inputs} features, the layer {name} needs {num_units} unit(s) of {fan_in} weights each."
            )
        weights, biases = network.layers[name]
        weights[:], biases[:] = [row.weights for row in layer_rows], [
            row.bias for row in layer_rows
        ]
    return network


def load_statistics(
    spark: SparkSession, model_dir: str, features: Sequence[str]
) -> tuple[list[str], DataFrame]:
    """Return ``features`` in the saved network's input order, together with their preprocessing statistics."""
    path = f"{model_dir}/model_statistics.parquet"
    if not files.exists(spark, path):
        raise ModelError(
            f"The model in {model_dir} was saved without the preparation of its inputs."
        )
    statistics_rows = sorted(
        spark.read.schema(STATISTICS_SCHEMA).parquet(path).take(len(features) + 1)
    )
    ordered_features = [row.feature for row in statistics_rows]
    if sorted(ordered_features) != sorted(features):
        raise ModelError(
            f"The model in {model_dir} was not trained on the features {list(features)}."
        )
    return ordered_features, create_small_df(spark, statistics_rows, STATISTICS_SCHEMA)


def with_network_outputs(
    df: DataFrame, network: Network, features: Sequence[str]
) -> DataFrame:
    """Add one output column per head, computed in double precision on Arrow batches of scaled rows."""
    float64_network = network.with_parameters(network.parameters.astype(np.float64))
    output_cols = [HEAD_OUTPUTS[head] for head in network.architecture.heads]

    @arrow_udf(", ".join(f"{name} double" for name in output_cols))
    def predict_udf(values: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            list(float64_network.predict(to_matrix(values)).values()), output_cols
        )

    return (
        df.withColumn("_outputs", predict_udf(assemble_values(features)))
        .select("*", "_outputs.*")
        .drop("_outputs")
    )


def score_test_rows(
    df: DataFrame, network: Network, features: Sequence[str], statistics: DataFrame
) -> DataFrame:
    """Impute and scale the test rows using ``statistics``, then add the network's outputs."""
    return with_network_outputs(
        apply_statistics(get_test_rows(df), features, statistics), network, features
    )


def _infer_architecture(
    units_by_layer: dict[str, list[Row]], heads: Sequence[str]
) -> Architecture:
    """Infer the architecture from the layer names and sizes. The caller must validate the layer shapes."""
    depth = sum(name.startswith("hidden") for name in units_by_layer)
    hidden_sizes = tuple(
        len(units_by_layer.get(f"hidden{layer}", ())) for layer in range(1, depth + 1)
    )
    head_fan_ins = [
        len(unit.weights) for head in heads for unit in units_by_layer.get(head, ())
    ]
    is_wide = bool(hidden_sizes) and max(head_fan_ins, default=0) > hidden_sizes[-1]
    return Architecture(
        hidden_sizes,
        tuple(heads),
        is_wide,
        cross_layers=sum(name.startswith("cross") for name in units_by_layer),
    )
