"""DataFrame -> DataFrame steps of the daily news job.

Every operator is a plain function over DataFrames with the business constants
as default parameters, so it composes with ``DataFrame.transform`` and stays a
lazy plan until a sink or the caller runs an action.
"""
