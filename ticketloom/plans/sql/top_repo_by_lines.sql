SELECT repo FROM entries GROUP BY repo QUALIFY rank() OVER (ORDER BY sum(lines) DESC) = 1
