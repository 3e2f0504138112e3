"""Layout of a feature store on a shared file system."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from featurekiln.runtime import path_exists
from featurekiln.schemas import PROPERTY_MASTER, stored_log_schema
from featurekiln.sources.daily import read_daily
from featurekiln.sources.tables import scan_table


@dataclass(frozen=True)
class FeatureStore:
    """Folders of one store: raw tables, the daily feature table, lookup
    snapshots, export files, quarantines and job progress marks."""

    root: str

    def _at(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    @property
    def features(self) -> str:
        return self._at("feature_mart", "property_features_daily")

    @property
    def activity_daily(self) -> str:
        return self._at("feature_mart", "activity_daily")

    @property
    def known_features(self) -> str:
        return self._at("feature_mart", "known_features_daily")

    @property
    def user_features(self) -> str:
        return self._at("feature_mart", "user_features_daily")

    @property
    def master(self) -> str:
        return self._at("raw", "property_master")

    def log(self, name: str) -> str:
        return self._at("raw", name)

    @property
    def snapshots(self) -> str:
        return self._at("online", "property_features")

    @property
    def exports(self) -> str:
        return self._at("exports_bucket")

    def quarantine(self, name: str) -> str:
        return self._at("quarantine", name)

    def reports(self, name: str) -> str:
        return self._at("reports", name)

    @property
    def progress(self) -> str:
        return self._at("_progress")

    def staging(self, name: str) -> str:
        return self._at("_staging", name)

    def read_features(self, spark: SparkSession) -> DataFrame:
        return read_daily(spark, self.features)

    def read_master(self, spark: SparkSession) -> DataFrame:
        return scan_table(spark, self.master, PROPERTY_MASTER)

    def read_log(self, spark: SparkSession, name: str) -> DataFrame:
        """A stored log with its ``log_date`` partition; empty before its first load."""
        schema = stored_log_schema(name)
        if not path_exists(spark, self.log(name)):
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(self.log(name)).select(*schema.fieldNames())
