-- uses: house_price_lines
SELECT community_code, community_name, province_code, province_name, year, quarter, whole_market, first_hand_market,
    second_hand_market
FROM (
    SELECT
        community_code, year, quarter,
        min(value) FILTER (index_type = 'General') AS whole_market,
        min(value) FILTER (index_type = 'New dwelling') AS first_hand_market,
        min(value) FILTER (index_type = 'Second-hand dwelling') AS second_hand_market
    FROM house_price_lines
    WHERE indices_and_rates = 'Index' AND index_type IN ('General', 'New dwelling', 'Second-hand dwelling')
    GROUP BY ALL
)
FULL JOIN provinces USING (community_code)
