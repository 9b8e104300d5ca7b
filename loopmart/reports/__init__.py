"""Reports on traffic delay by location and time, built from hourly facts and the daily rollup."""
