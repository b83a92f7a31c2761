"""DataFrame -> DataFrame building blocks: joins, integration, profiles, reports,
ordered running sums, upserts, features, sampling, models and evaluation."""
