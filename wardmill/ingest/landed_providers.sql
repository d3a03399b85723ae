-- The provider directory as a run of 2024-06-30 lands it.
SELECT *, DATE '2024-06-30' AS loaded_at FROM providers
