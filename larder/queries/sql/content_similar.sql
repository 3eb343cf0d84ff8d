WITH $strategy_lists
SELECT * FROM by_content WHERE rank <= 10
