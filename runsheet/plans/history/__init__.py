"""Agency certification level history, modeled as a type 2 slowly changing dimension (SCD2)."""
