-- uses: section_counts
SELECT
    municipality_code, year, count(*) AS sections, CAST(sum(foreign_nationals) AS BIGINT) AS foreign_nationals,
    CAST(sum(spanish_nationals) AS BIGINT) AS spanish_nationals,
    sum(abs(foreign_share - spanish_share)) / 2 AS dissimilarity
FROM (
    SELECT
        *,
        foreign_nationals / nullif(sum(foreign_nationals) OVER town, 0) AS foreign_share,
        spanish_nationals / nullif(sum(spanish_nationals) OVER town, 0) AS spanish_share
    FROM section_counts
    WHERE foreign_nationals >= 0 AND spanish_nationals >= 0
    WINDOW town AS (PARTITION BY municipality_code, year)
)
GROUP BY ALL
