-- The markets at the centre of the analysis.
SELECT unnest(['Crude Oil', 'Natural Gas', 'Gold', 'S&P500', 'BSE', 'FTSE', 'Hang Seng', 'Dow Jones']) AS market
